"""Generate labelled examples for an unlabelled corpus by embedding synthetic PII and hard negatives in its own words.

Every value is generated from a template, so no real PII is needed to train a detector.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.frames import select_ids_and_texts
from hazecast.llm.pii_spans import CUES, NON_PII_CUES, Span, iban_remainder, passes_luhn

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
EXAMPLE_SCHEMA = f"text string, spans {SPANS_TYPE}"

# In a template, these symbols expand to a random character, <n> to a number up to 255, and <w> or <W> to a word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_letters,
    "!": "!#$%&*?@^",
}
# Formats that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "<w>.<w>@<w>.com",
        "<w>##@<w>.<w>.org",
        "<w> [at] <w> [dot] com",
        "<w>(at)<w>.de",
        "<w> @ <w>.net",
    ),
    "ip": (
        "<n>.<n>.<n>.<n>",
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "fe80::%%%%:%%%%",
        "2a0#:%%%%::%%",
    ),
    "card": (
        "4" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
        "+1-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00##################",
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "ES00" + "#" * 20,
    ),
    "secret": ("AKIA" + "^" * 16, "sk-" + "*" * 32, "ghp_" + "*" * 36),
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("##########", "###-####", "### ### ###", "#### ######"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 40),
}
# Hard negatives: dates, times, versions, amounts, catalogue numbers and the like.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "20##-0#-2# 1#:3#:0#",
    "19##-20##",
    "#.#.##",
    "#.##.####.###",
    "<n>.<n>.<n>.<n>.<n>",
    "3##.<n>.<n>.9##",
    "<n>.4##.<n>.<n>",
    "#.###.###",
    "## ### ###",
    "######.##",
    "#.########",
    "978-#-###-#####-#",
    "978##########",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "## ## ### # ## ### ##",
    "19## 19## 20## 20##",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "<w>@#.#.#",
    "## @ #.##",
    "<w> @<w>",
    "<w>_<w>_<w>_v#",
    "AB##^^^^^^^^^^^^",
)
_CUE_AFFIXES = (
    ("{} ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}=", ""),
    ("{} is ", "."),
    ("{} no. ", ","),
)
_PLAIN_AFFIXES = (("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'))
# Passwords and keys have no fixed format. They are identified by name, unless a placeholder or plain prose follows.
_SECRET_NAMES = (
    "password",
    "Password",
    "passwd",
    "pwd",
    "DB_PASSWORD",
    "<w>_secret",
    "secret",
    "api_key",
    "authToken",
)
_PASSWORD_TEMPLATES = (
    "<w>#<w>",
    "<w>##",
    "<W><W><W>",
    "<W>##!",
    "<W>!<w>#",
    "*" * 9 + "#",
    "~" * 12,
    "~" * 28,
    "*!***!**#*",
)
_PLAIN_PASSWORD_TEMPLATES = ("<w><w>", "<w>-<w>-<w>", "<w>_<w>", "######", "########")
_PLACEHOLDER_TEMPLATES = (
    "null",
    "None",
    "required",
    "true",
    "string",
    "${<w>}",
    "$<W>",
    "{{<w>}}",
    "<w>()",
    "xxxxxxxx",
    "####",
)
_ASSIGNMENT_AFFIXES = (
    ("{}: ", ""),
    ("{}=", ""),
    ("{} = ", ";"),
    ('{} = "', '"'),
    ('"{}": "', '",'),
    ("{} => '", "'"),
)
_ITEMS_PER_EXAMPLE = 5


def _fill_template(template: str, chance: random.Random) -> str:
    def expand_symbol(match: re.Match) -> str:
        if match[0] == "<n>":
            return str(chance.randrange(256))
        if match[0] == "<w>":
            return "".join(
                chance.choices(string.ascii_lowercase, k=chance.randint(2, 9))
            )
        return (
            _fill_template("<w>", chance).title()
            if match[0] == "<W>"
            else chance.choice(_ALPHABETS[match[0]])
        )

    return re.sub(r"<[nwW]>|[#%^*~!]", expand_symbol, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(re.sub(r"\D", "", card)))
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value


def _generate_item(chance: random.Random) -> tuple[str | None, str | None, str]:
    """Return a random (kind, cue, value). The kind is None for a hard negative, and the preceding cue is optional."""
    draw = chance.random()
    if draw < 0.4:
        kind = chance.choices(
            list(_UNAMBIGUOUS_TEMPLATES),
            [len(templates) for templates in _UNAMBIGUOUS_TEMPLATES.values()],
        )[0]
        value = _with_check_digits(
            kind, _fill_template(chance.choice(_UNAMBIGUOUS_TEMPLATES[kind]), chance)
        )
        return kind, chance.choice([None, chance.choice(CUES[kind])]), value
    kind = chance.choice(list(_AMBIGUOUS_TEMPLATES))
    if draw < 0.55:
        return (
            kind,
            chance.choice(CUES[kind]),
            _fill_template(chance.choice(_AMBIGUOUS_TEMPLATES[kind]), chance),
        )
    template = chance.choice(
        _AMBIGUOUS_TEMPLATES[kind] if draw < 0.7 else _NON_PII_TEMPLATES
    )
    return (
        None,
        chance.choice([None, chance.choice(NON_PII_CUES)]),
        _fill_template(template, chance),
    )


def _generate_item_with_context(
    chance: random.Random,
) -> tuple[str | None, str, str, str]:
    """Return a random (kind, prefix, value, suffix). The kind is None for a hard negative."""
    kind, cue, value = _generate_item(chance)
    prefix, suffix = chance.choice(_CUE_AFFIXES if cue else _PLAIN_AFFIXES)
    return kind, prefix.format(cue), value, suffix


def _generate_password_with_context(
    chance: random.Random,
) -> tuple[str | None, str, str, str]:
    """Like ``_generate_item_with_context``, but for values that may follow the name of a secret."""
    assignment_affixes = chance.choice(_ASSIGNMENT_AFFIXES)
    prose_affixes = (chance.choice(["{} is ", "{} "]), chance.choice(["", "."]))
    kind, templates, (prefix, suffix) = chance.choice(
        [
            *[
                (
                    "secret",
                    _PASSWORD_TEMPLATES + _PLAIN_PASSWORD_TEMPLATES,
                    assignment_affixes,
                )
            ]
            * 3,
            (
                "secret",
                _PASSWORD_TEMPLATES + _PLAIN_PASSWORD_TEMPLATES,
                ("<w>://<w>:", chance.choice(["@<w>/<w>", "@<w>:####"])),
            ),
            ("secret", ("<w> <w> <w> <w>", *_PASSWORD_TEMPLATES), ('{}: "', '"')),
            ("secret", _PASSWORD_TEMPLATES, prose_affixes),
            (None, _PLACEHOLDER_TEMPLATES, assignment_affixes),
            *[(None, ("<w>", "<w><w>", "<W>", "<w>-<w>", "####"), prose_affixes)] * 2,
        ]
    )
    prefix = prefix.format(chance.choice(_SECRET_NAMES))
    return kind, *(
        _fill_template(template, chance)
        for template in (prefix, chance.choice(templates), suffix)
    )


def _generate_example(chance: random.Random, filler_words: list[str]) -> dict:
    text, spans = "", []
    for _ in range(_ITEMS_PER_EXAMPLE):
        kind, prefix, value, suffix = (
            _generate_password_with_context
            if chance.random() < 0.2
            else _generate_item_with_context
        )(chance)
        text += (
            "".join(
                f"{word} "
                for word in chance.choices(filler_words, k=chance.randrange(8))
            )
            + prefix
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += value + suffix + chance.choice("    \n")
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    docs: DataFrame,
    count: int = 4000,
    sampled_documents: int = 200,
    sampled_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with its ground-truth ``spans``.

    The filler vocabulary is ``sampled_words`` words sampled from anywhere in each of up to ``sampled_documents`` texts.
    """
    hashed_docs = select_ids_and_texts(docs).withColumn(
        "lot", F.xxhash64("doc_id", "text", F.lit(seed))
    )
    # Downsample first so the data collected for the limit does not grow with the number of tasks.
    downsampled = hashed_docs.where(
        F.pmod("lot", F.lit(docs.count() // sampled_documents + 1)) == 0
    )
    all_words = F.regexp_extract_all("text", F.lit(r"\p{L}{1,20}"), 0)
    hashed_words = F.transform(
        all_words,
        lambda word, index: F.struct(F.xxhash64("lot", index), word.alias("word")),
    )
    word_sample = F.slice(F.sort_array(hashed_words), 1, sampled_words)["word"]
    sample = (
        downsampled.select("lot", word_sample.alias("words"))
        .orderBy("lot")
        .limit(sampled_documents)
    )
    filler_words = sorted(word for row in sample.collect() for word in row.words) or [
        "and"
    ]
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(random.Random(f"{seed}:{example_id}"), filler_words)
                for example_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return docs.sparkSession.range(0, count, 1, count // 1000 + 1).mapInArrow(
        generate_batches, EXAMPLE_SCHEMA
    )
