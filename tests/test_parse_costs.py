"""Performance checks for the single pass that parses all landed responses."""

import re
from unittest.mock import patch

from hazecast import schema
from hazecast.jobs import ingest
from hazecast.operators.cleaning import clean_responses
from tests.support import at, make_df, response

# The JVM interprets methods with more than this many bytes of bytecode instead of JIT-compiling them.
JIT_LIMIT = 8000


def test_batch_day_and_shard_codegen_stays_under_jit_limit(spark, warehouse, capsys):
    responses = [
        response(1, "a", at(30), at(1), 50),
        response(2, "a", at(49), at(47), "-"),
    ]
    parsed_df = clean_responses(make_df(spark, schema.RESPONSES, responses))

    with patch.object(
        type(parsed_df),
        "checkpoint",
        autospec=True,
        side_effect=type(parsed_df).checkpoint,
    ) as checkpoint_spy:
        batch = ingest._materialize_batch(warehouse, parsed_df)

    checkpoint_spy.call_args.args[0].explain("codegen")
    generated_code = capsys.readouterr().out
    assert "XXH64.hash" in generated_code
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT
    )
    assert sorted(batch.bronze_days) == ["2025-03-03", "2025-03-04"]
    assert batch.silver_days == ["2025-03-03"]
    assert (batch.stale_days, batch.unusable_days) == (["2025-03-04"], ["2025-03-05"])
