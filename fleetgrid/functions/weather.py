"""Weather condition codes.

``is_dry`` is 1 for the dry terms and 0 for the rain and snow terms below, and
null for any other text (compound terms such as 多云转小雨 included).
``is_rain`` is 1 when the text contains 雨 (rain), so snow is 0; it has the
opposite polarity to ``is_dry``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather terms with their dry code: sunny, cloudy, overcast are dry (1);
# light, moderate, heavy rain, showers, light, moderate, heavy snow are not (0).
DRY_CODES = {
    "晴": 1, "多云": 1, "阴": 1,
    "小雨": 0, "中雨": 0, "大雨": 0, "阵雨": 0,
    "小雪": 0, "中雪": 0, "大雪": 0,
}

# The character for rain.
RAIN_CHAR = "雨"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_dry(condition: Column | str, strict: bool = False) -> Column:
    """1 for a dry term, 0 for rain or snow, null for an unknown term (an error when strict)."""
    code_map = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in DRY_CODES.items()))
    code = F.try_element_at(code_map, _col(condition)).cast("int")
    if strict:
        code = F.when(code.isNull(), F.raise_error(F.concat(F.lit("unknown weather term: "), _col(condition)))).otherwise(code)
    return code


def is_rain(condition: Column | str) -> Column:
    """1 when the condition text contains the rain character, else 0 (null text included)."""
    return F.coalesce(_col(condition).contains(RAIN_CHAR), F.lit(False)).cast("int")
