import math
import re
from itertools import product

from tests.support import create_df, collect_sorted_rows
from tidecast.functions.numeric import parse_decimal
from tidecast.session import materialize


def test_parse_decimal_accepts_exactly_finite_decimals_with_a_single_cast(spark):
    def reference_parse_decimal(text):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" +-.e7", repeat=length)
    ]
    texts += [
        None,
        "1f",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "-1E999",
        "1\n",
        "\t1",
        "-0123456789.5E-3",
    ]
    parsed_df = materialize(create_df(spark, "text string", zip(texts))).selectExpr(
        "text", f"{parse_decimal('text')} AS n"
    )
    assert dict(collect_sorted_rows(parsed_df)) == {
        text: reference_parse_decimal(text) for text in texts
    }
    assert (
        parsed_df._jdf.queryExecution().optimizedPlan().toString().count("try_cast")
        == 1
    )
