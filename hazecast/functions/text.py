"""City name normalization and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def city_key(typed: Column | str) -> Column:
    """Normalize a user-entered city name by trimming and lowercasing it. Null becomes the empty string."""
    return F.coalesce(F.lower(F.btrim(typed, F.lit(WHITE_SPACE))), F.lit(""))


def display_name(city: Column | str) -> Column:
    """Title-case a city name, including after hyphens and apostrophes, which ``initcap`` skips."""

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalised).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(city, F.lit(r"\p{L}+|\P{L}+"), 0), capitalise),
        "",
    )
