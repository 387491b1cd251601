"""Consistent weighted sampling (Ioffe, 2010) fingerprints using only built-in DataFrame functions.

Each fingerprint slot identifies one sample of a document's weighted terms. Two documents match in a
slot with probability ``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard
similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnan,
    length,
    lit,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from shelfscope.llm.frames import text_or_empty

SAMPLES = 32
_SLOT_DIGITS = 8


def fingerprint_texts(docs: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Replace ``text`` with a ``fingerprint`` of its words, weighted by term frequency.

    Text is lowercased and split on whitespace. Null and blank texts get the same fingerprint.
    Duplicate rows and all other columns are preserved; those columns must be groupable.
    """
    other_cols = docs.drop("text", "fingerprint").columns
    # Grouping directly by the columns lets Spark reuse the input's existing partitioning.
    keys = [f"key_{index}" for index in range(len(other_cols))]
    quoted = [f"`{name.replace('`', '``')}`" for name in other_cols]
    text = text_or_empty()
    terms = _count_terms(
        docs.select(*quoted, xxhash64(text), text).toDF(*keys, "hash", "text")
    )
    row_count = count_if(col("place") == 0).cast("int").alias("copies")
    fingerprints = terms.groupBy(*keys, "hash").agg(
        row_count, _aggregate_fingerprint(num_samples)
    )
    exploded = fingerprints.select("*", explode(array_repeat(lit(0), "copies")))
    return exploded.select(*keys, "fingerprint").toDF(*other_cols, "fingerprint")


def fingerprint_terms(
    terms: DataFrame, by: Sequence[str], num_samples: int = SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` per group from distinct ``term`` values and their ``weight``.

    Any weighting works, e.g. TF-IDF. Terms with a null, NaN or non-positive weight are ignored.
    """
    weight = col("weight").cast("double")
    valid_terms = terms.filter((weight > 0) & ~isnan(weight))
    hashed = valid_terms.select(*by, xxhash64("term").alias("term"), weight)
    return hashed.groupBy(*by).agg(_aggregate_fingerprint(num_samples))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots that match between two fingerprints, from 0 to 1."""
    num_slots = (length(left) / _SLOT_DIGITS).cast("int")

    def slot_matches(slot: Column) -> Column:
        start = slot * _SLOT_DIGITS + 1
        return substring(left, start, _SLOT_DIGITS) == substring(
            right, start, _SLOT_DIGITS
        )

    return size(F.filter(sequence(lit(0), num_slots - 1), slot_matches)) / num_slots


def _count_terms(docs: DataFrame) -> DataFrame:
    """Return one row per distinct word: ``term`` (hash), ``weight`` (count) and ``place`` (index).

    Words are sorted and counted within each row to avoid shuffling them.
    """
    words = regexp_extract_all(lower("text"), lit(r"\S+"), 0)
    terms = col("terms")
    ends = col("ends")
    end = col("end")
    hashed = docs.withColumn(
        "terms", sort_array(transform(words, lambda w: xxhash64(w)))
    )
    run_ends = F.filter(
        sequence(lit(1), greatest(size(terms), lit(1))),
        lambda i: coalesce(get(terms, i - 1) != get(terms, i), lit(True)),
    )
    runs = hashed.withColumn("ends", run_ends)
    exploded = runs.select("*", posexplode_outer(ends).alias("place", "end"))
    count = end - zeroifnull(get(ends, col("place") - 1))
    return exploded.select(
        *docs.drop("text").columns,
        "place",
        zeroifnull(get(terms, end - 1)).alias("term"),
        coalesce(count, lit(1)).cast("double").alias("weight"),
    )


def _aggregate_fingerprint(num_samples: int) -> Column:
    """Aggregate ``term`` and ``weight`` into a fingerprint.

    Each sample's minimum draw identifies both the term and its grid step.
    """
    min_draws = array(
        [F.min(_draw(sample_index)) for sample_index in range(num_samples)]
    )
    slots = transform(
        min_draws,
        lambda draw: lpad(
            F.hex(shiftrightunsigned(xxhash64(draw), 32)), _SLOT_DIGITS, "0"
        ),
    )
    return lower(array_join(slots, "")).alias("fingerprint")


def _draw(sample_index: int) -> Column:
    """Return ``c / z``, where ``z`` is the first point above the weight on the term's random grid.

    The grid has one point at ``1 / u1`` and a logarithmic spacing of ``-ln(u1 * u2)``. The spacing
    and ``c`` both follow Gamma(2, 1). Most weights fall in the step just below ``1 / u1``, so a
    fast path finds that step without computing logarithms.
    """
    u1, u2 = _build_uniform_exprs(2 * sample_index)
    u3, u4 = _build_uniform_exprs(2 * sample_index + 1)
    steps = f"floor(-ln(weight * {u1}) / ln({u1} * {u2})) + 1"
    in_first_step = f"weight * {u1} < 1 AND weight >= {u2}"
    step_factor = f"if({in_first_step}, 1D, pow({u1} * {u2}, {steps}))"
    return expr(f"-ln({u3} * {u4}) * {u1} * {step_factor}")


def _build_uniform_exprs(seed: int) -> list[str]:
    """Build SQL for two uniform values in (0, 1) that depend only on the term and ``seed``."""
    hash_expr = f"xxhash64({seed}, term)"
    halves = f"shiftrightunsigned({hash_expr}, 32)", f"({hash_expr} & {2**32 - 1})"
    return [f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves]
