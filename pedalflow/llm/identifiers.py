"""Direct identifiers in text, found with regular expressions and checksums, in DataFrame functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.corpus import DOC_KEY, total, with_columns_evaluated_once

# The look-behinds and possessive quantifiers change no match. They keep the search linear and off the call stack in
# a very long run of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Something that every match of each kind holds and that is quick to look for.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
}


def find_identifiers(rows: DataFrame) -> DataFrame:
    """The valid leftmost, non-overlapping matches of each kind in `keyed` rows, with the columns of `located`."""
    text = F.col("text")
    searches = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.when(text.rlike(_PREFILTER_PATTERNS[kind]), search(pattern)).alias(
                    "search"
                ),
            )
            for kind, pattern in PATTERNS.items()
        )
    )
    searched = rows.where(text.rlike("[@0-9]")).select(*DOC_KEY, F.inline(searches))
    valid = F.transform(
        "search.values",
        lambda value, index: F.when(_is_valid(F.col("kind"), value), index),
    )
    return locate_matches(
        with_columns_evaluated_once(searched, wanted=F.array_compact(valid))
    )


def search(pattern: str) -> Column:
    """The matches of a pattern in `text` as `values`, and the `gaps` before, between and after them."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)
    return F.struct(values.alias("values"), F.split("text", pattern).alias("gaps"))


def locate_matches(searched: DataFrame) -> DataFrame:
    """One row per match of each (rank, variant, kind, search) whose index is in the ascending array `wanted`.

    Adds its index, value, start and end in code points. The matches of a repeated document are given once.
    """
    values = F.col("search.values")
    gaps = F.col("search.gaps")

    def described(index: Column, turn: Column) -> Column:
        previous = F.coalesce(F.get("wanted", turn - 1), F.lit(-1))
        passed = F.concat_ws(
            "",
            *(
                F.slice(pieces, previous + 2, index - previous)
                for pieces in (values, gaps)
            )
        )
        return F.struct(
            index.alias("index"),
            values[index].alias("value"),
            F.length(passed).alias("advance"),
        )

    matches = searched.select(
        *DOC_KEY, "kind", F.inline(F.transform("wanted", described))
    )
    so_far = (
        Window.partitionBy(*DOC_KEY, "kind")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches.distinct()
        .withColumn("end", F.sum("advance").over(so_far))
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("advance")
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_address = F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", is_address)
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        total(
            F.transform(
                F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weighted
            )
        )
        % 10
        == 0
    )
