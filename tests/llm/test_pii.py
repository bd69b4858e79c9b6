"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from hazecast.llm.pii import (
    calibrate_threshold,
    export_trees,
    build_labelled_candidates,
    redact_personal_data,
    train_detector,
)
from hazecast.llm.pii_examples import generate_synthetic_examples
from hazecast.llm.pii_spans import find_candidate_spans, certain_spans
from tests.llm.corpus import (
    documents,
    get_ids_and_texts,
    numbered,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(pii_type: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if pii_type == "ip":
        return max(map(int, text.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[pii_type]


def brute_force(text: str) -> list[tuple]:
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_match(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        *"@.. -+_(é\n01",
        "a",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "0001",
        "1.2.",
        "4111111111111111",
        "+1 555",
        "🙂",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, numbered([generate_text(random.Random(seed), 80) for seed in range(20)])
    )


@pytest.fixture(scope="module")
def detector(corpus):
    return train_detector(generate_synthetic_examples(corpus))


def test_certain_spans_match_reference_patterns():
    for text in generate_fuzz_texts(20_000):
        assert sorted(certain_spans(text)) == sorted(brute_force(text)), text


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "1.", "a.", "a@", "+1(", "(", "a:", "token=", "pwd", "://a:"],
)
def test_span_detection_takes_linear_time_on_repetitive_input(unit):
    text = f"@ {unit * 60_000}"
    start_time = time.process_time()

    certain_spans(text), list(find_candidate_spans(text))

    assert time.process_time() - start_time < 10


def test_certain_spans_are_subset_of_all_spans_on_edge_cases(spark, detector):
    rows = make_rows_with_edge_cases(
        [
            *generate_fuzz_texts(300),
            generate_text(random.Random(0), 30_000) + " last@example.com",
        ]
    )

    redacted_rows = redact_personal_data(documents(spark, rows), detector).collect()

    assert sort_null_safe(
        (row.doc_id, list(map(tuple, row.certain_spans))) for row in redacted_rows
    ) == sort_null_safe(
        (doc_id, brute_force(text)) for doc_id, text in get_ids_and_texts(rows)
    )
    assert all(set(row.certain_spans) <= set(row.spans) for row in redacted_rows)


def test_detector_uses_format_and_context_for_pii_missed_by_patterns(spark, detector):
    expected = {
        "Write to ann [at] example [dot] org today": "Write to [EMAIL] today",
        "ring (415) 555-0134 or 415-555-0199.": "ring [PHONE] or [PHONE].",
        "phone: 4155550134": "phone: [PHONE]",
        "né 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "né [SSN], IBAN [IBAN]",
        f'token = "{"0f3a9" * 8}" ok': 'token = "[SECRET]" ok',
        "from 2001:db8:85a3:8d31:1319:8a2e:3701:7348 now": "from [IP] now",
        "at +1 (826) 555-4081 190.137.223.204 then": "at [PHONE] [IP] then",
    }
    non_pii_texts = [
        "order 4155550134",
        f"commit {'0f3a9' * 8}",
        "on 2024-03-15, Version 2.0.",
        "no 4111111111111112 card",
    ]
    expected |= {text: text for text in non_pii_texts}
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(expected)]

    redacted_rows = (
        redact_personal_data(documents(spark, rows), detector)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in redacted_rows] == list(expected.values())


# Hand-written cases in formats and contexts absent from the synthetic examples. Each secret is delimited by « and ».
TEXT_WITH_SECRETS = """
password: «hunter2secret»
password = "«CorrectHorseBatteryStaple»"
api_key=«abcdEFGHijklMNOPqrstUVWX»
postgres://admin:«s3cretpw»@localhost/db
export MYSQL_ROOT_PASSWORD=«Tr0ub4dor&3»
spring.datasource.password=«letmein»
{"client_secret":"«qwertyuiopasdfgh»","scope":"read"}
<password>«Sommer!Regen»</password>
Passwort: «geheimnisvoll»
Mot de passe : «soleil1984»
My wifi password is «Blue.Moon77», come by any time.
mysql --user=root --password=«toor» shop
redis://:«p4ssw0rd-cache»@cache:6379/0
amqp://guest:«guest»@rabbit/vhost
config['SECRET_KEY'] = '«django-insecure-zzkpwqe»'
Authorization: Bearer «eyJhbGciOiJIUzI1NiJ9.e30.ZRrHA1JJJW8opsbCGfG»
passphrase: "«open sesame seed bun»"
SMTP_PASS=«mailmailmail»
aws_secret_access_key = «wJalrXUtnFEMI/KMDENG/bPxRfiCYEXAMPLEKEY»
Server=db;Uid=sa;Pwd=«Adm1n!»;
token := "«glpat-AbCdEfGhIjKlMnOpQrSt»"
I changed the password to «xK#vv9qL» yesterday.
X-Api-Key: «zyxwvutsrqponmlk»
password\t=\t«iloveyou»
""".strip().split("\n")
TEXT_WITHOUT_SECRETS = """
Your password must have eight characters.
The password is incorrect.
It is no secret that prices rose.
Each token carries a position.
password: ${DB_PASSWORD}
password = getpass()
api_key = os.environ["KEY"]
token: null
Password: ********
max_tokens=2048
The bearer of this letter is a friend.
See https://example.org:8080/docs for the secret recipe.
""".strip().split("\n")


def test_redacts_hand_written_secrets_without_false_positives(spark, detector):
    texts = [
        re.sub("[«»]", "", text) for text in TEXT_WITH_SECRETS
    ] + TEXT_WITHOUT_SECRETS
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]

    redacted_texts = [
        row.text
        for row in redact_personal_data(documents(spark, rows), detector)
        .orderBy("doc_id")
        .collect()
    ]

    missed = [
        text
        for text, redacted in zip(TEXT_WITH_SECRETS, redacted_texts)
        if redacted != re.sub("«.*»", "[SECRET]", text)
    ]
    print(f"{len(missed)} of {len(TEXT_WITH_SECRETS)} missed: {missed}")
    assert len(missed) <= 0.1 * len(TEXT_WITH_SECRETS) and set(missed).isdisjoint(
        TEXT_WITH_SECRETS[:4]
    )
    assert redacted_texts[len(TEXT_WITH_SECRETS) :] == TEXT_WITHOUT_SECRETS


def test_precision_and_recall_on_unseen_examples(spark, corpus, detector):
    examples = generate_synthetic_examples(corpus, count=800, seed=1).collect()
    docs_df = documents(
        spark,
        [
            {"doc_id": doc_id, "text": example.text}
            for doc_id, example in enumerate(examples)
        ],
    )

    rows = redact_personal_data(docs_df, detector).collect()

    ground_truth = {
        (doc_id, span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    predicted, certain = (
        {(row.doc_id, span) for row in rows for span in row[column]}
        for column in ("spans", "certain_spans")
    )
    assert (
        len(ground_truth & predicted)
        > 0.97 * len(ground_truth)
        > 2 * len(ground_truth & certain)
    )
    assert len(ground_truth & (predicted - certain)) > 0.97 * len(predicted - certain)


def test_exported_tree_margins_match_spark_ml(spark, corpus):
    candidates_df = build_labelled_candidates(
        generate_synthetic_examples(corpus, 100)
    ).withColumn("features", array_to_vector("features"))
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(candidates_df)
    scored_rows = model.transform(candidates_df).collect()

    margins = export_trees(spark, model).margins(
        np.array([row.features for row in scored_rows])
    )

    assert margins == pytest.approx([row.rawPrediction[1] for row in scored_rows])


def test_calibrates_threshold_to_target_probability():
    bins = [(2.0, 10, 10), (1.0, 7, 10), (0.0, 3, 10), (-1.0, 0, 10)]

    assert [calibrate_threshold(bins, target) for target in (0.2, 0.5, 0.9)] == [
        -0.5,
        0.5,
        1.5,
    ]
    assert (
        calibrate_threshold([], 0.5)
        == calibrate_threshold(bins[3:], 0.5)
        == float("inf")
    )


def test_handles_empty_table(spark, detector):
    assert redact_personal_data(documents(spark, []), detector).collect() == []
    assert generate_synthetic_examples(documents(spark, []), count=5).count() == 5
