"""Licence detection for documents, in a single pass without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    get,
    lit,
    sort_array,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from shelfscope.llm.frames import repartition_if_small, text_or_empty
from shelfscope.llm.license_matching import LicenseMatcher
from shelfscope.llm.license_templates import USAGES, Template, build_standard_templates

# Keyword prefilter. Every standard template contains at least one of these cues.
CUE_PATTERN = (
    r"licen[cs]|rights\s+reserved|public\s+domain|permission|redistribution"
    r"|commons|cc[ -]by|cc0|gpl|gfdl|apache"
)
_FINDINGS_SCHEMA = (
    "array<struct<start:long, end:long, license:string, usage:string, bytes_saved:int,"
    " missing:array<string>, added:array<string>>>"
)
_BLOCK_CHARS = 2048
_NOTICE_CHARS = 256


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = build_standard_templates(),
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the most restrictive ``usage`` and ``findings`` per row.

    The text around each match of the ``cues`` regex is a candidate block. Templates whose required
    words appear in the block are compared word by word. When matches overlap, the template with the
    highest ``bytes_saved`` as a compression dictionary for its match is kept. Each finding includes
    its ``start`` and ``end`` offsets in code points and the ``missing`` and ``added`` words.
    Texts with no findings, including null and empty ones, get empty lists and usage ``unstated``.
    Raise ``ValueError`` if a template contains no cue, since it could never be detected.
    """
    for template in templates:
        if not re.search(cues, re.sub("[{}]", "", template.wording), re.IGNORECASE):
            raise ValueError(
                f"No cue matches the wording of {template.license}; extend the cues."
            )
    dtype = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = _build_matchers(templates)
        for batch in batches:
            results = [[]] * len(batch)
            has_cue = pc.match_substring_regex(batch["text"], cues, ignore_case=True)
            for row in np.flatnonzero(has_cue.to_numpy(zero_copy_only=False)):
                results[row] = _find_licenses(
                    batch["text"][row].as_py(), matchers, cues
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "findings": pa.array(results, dtype)}
            )

    texts = repartition_if_small(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    detected_usages = array_intersect(lit(list(USAGES[::-1])), "findings.usage")
    return texts.mapInArrow(
        scan_batches, f"doc_id long, findings {_FINDINGS_SCHEMA}"
    ).select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        coalesce(get(detected_usages, 0), lit("unstated")).alias("usage"),
        "findings",
    )


def _build_matchers(templates: Sequence[Template]) -> list[LicenseMatcher]:
    """Build one matcher per template length bucket, so short notices use a narrow search window."""
    buckets = {}
    for template in templates:
        length_bucket = (len(template.wording) // _NOTICE_CHARS).bit_length()
        buckets.setdefault(length_bucket, []).append(template)
    return [LicenseMatcher(bucket) for bucket in buckets.values()]


def _find_licenses(text: str, matchers: list[LicenseMatcher], cues: str) -> list[dict]:
    """Return findings in text order, resolving overlaps by earliest start, then longest span."""
    findings = [
        finding | {"start": start + finding["start"], "end": start + finding["end"]}
        for matcher in matchers
        for start, end in _find_candidate_blocks(text, cues, matcher.margin)
        for finding in matcher.findings(text[start:end])
    ]
    deduplicated = []
    for finding in sorted(findings, key=lambda f: (f["start"], -f["end"])):
        if not deduplicated or deduplicated[-1]["end"] <= finding["start"]:
            deduplicated.append(finding)
    return deduplicated


def _find_candidate_blocks(text: str, cues: str, margin: int) -> list[list[int]]:
    """Return spans extending ``margin`` characters around each cue, merging nearby spans."""
    blocks = []
    for cue in re.finditer(cues, text, re.IGNORECASE):
        start = max(0, cue.start() - margin)
        end = cue.end() + margin
        if (
            blocks
            and start <= blocks[-1][1]
            and end - blocks[-1][0] <= _BLOCK_CHARS + 2 * margin
        ):
            blocks[-1][1] = end
        else:
            blocks.append([start, end])
    return blocks
