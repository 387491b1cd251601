"""Test column expressions against hand-computed values and pure Python implementations."""

import csv
import json
import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit, transform, when
from pyspark.sql.types import ArrayType, IntegerType, MapType

from shelfscope.functions import catalog, csv_text, reviews, vectors
from shelfscope.functions.literals import decode_literal
from shelfscope.functions.missing import MISSING_TOKENS, finite, null_if_token
from shelfscope.functions.numeric import round_half_even
from shelfscope.functions.text import tokens
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.schemas import PRODUCTS
from tests import awkward


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = create_local_dataframe(spark, zip(values), f"x {data_type}").coalesce(1)
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate


def test_missing_value_tokens_require_exact_match(apply):
    non_missing = [" ", "NA ", "na", "none", "0"]
    assert len(MISSING_TOKENS) == 19
    assert (
        apply(null_if_token, "string", [*MISSING_TOKENS, None, *non_missing])
        == [None] * 20 + non_missing
    )


def test_non_finite_numbers_become_null(apply):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -1e308]
    assert apply(finite, "double", values) == [None, None, None, None, 0.0, -1e308]


def test_round_half_even_tolerates_floating_point_error(apply):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        1.005: 1.0,
        1.015: 1.02,
        -0.125: -0.12,
        None: None,
    }
    cases |= {0.125 + 1e-12: 0.12, 0.125 + 1e-8: 0.13, 0.135 - 1e-12: 0.14, 2.0: 2.0}
    assert apply(round_half_even, "double", cases) == list(cases.values())
    assert str(apply(round_half_even, "double", [-0.001])) == "[0.0]"


def test_vote_parsing_requires_exact_format(apply):
    texts = [
        "[7, 3]",
        "[000000001, 999999999]",
        "[1234567890, 1]",
        "[1,2]",
        "[1, 2]\n",
        None,
    ]
    assert apply(reviews.helpful_votes, "string", texts) == [
        7,
        1,
        None,
        None,
        None,
        None,
    ]
    assert apply(reviews.total_votes, "string", texts) == [
        3,
        999999999,
        None,
        None,
        None,
        None,
    ]


def test_review_year_uses_fixed_length_years(apply):
    timestamps = [
        awkward.NEW_YEAR_2014,
        awkward.NEW_YEAR_2014 + 86400,
        0.0,
        -1.0,
        math.nan,
        1e300,
    ]
    assert apply(reviews.review_year, "double", timestamps) == [
        2013,
        2014,
        1970,
        1969,
        None,
        None,
    ]


def test_category_does_not_fall_back_to_later_paths(apply):
    paths = [[["a", "b"]], [[""], ["b"]], [[], ["b"]], [None], [], None]
    assert apply(catalog.first_category, "array<array<string>>", paths) == [
        "a",
        "",
        *[None] * 4,
    ]
    assert apply(catalog.top_category, "array<array<string>>", paths) == [
        "a",
        *[None] * 5,
    ]


def test_category_nodes_are_deduplicated(apply):
    paths = [["top", str(i // 2)] for i in range(40_000)]
    (nodes,) = apply(catalog.category_nodes, "array<array<string>>", [paths])
    assert sorted(nodes) == [["top"], *sorted(paths[::2])]


def test_tokenization_uses_locale_independent_unicode_lowercasing(spark, apply):
    titles = [" Red  PIANO ", "a\tB, c", "", "TITLE É İ ΟΔΟΣ ẞ"]
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = apply(tokens, "string", [*titles, None])
    finally:
        locale.setDefault(original_locale)
    assert actual == [title.lower().split(" ") for title in titles] + [[]]


def test_valid_vector_requires_expected_size_and_finite_values(apply):
    arrays = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [None, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        None,
    ]
    actual = apply(lambda x: vectors.is_valid_vector(x, 2), "array<double>", arrays)
    assert actual == [True, *[False] * 6]


def test_cosine(apply):
    arrays = [[3.0, 4.0], [-6.0, -8.0], [4.0, -3.0], [0.0, 0.0]]
    actual = apply(
        lambda x: vectors.cosine(x, lit([3.0, 4.0])), "array<double>", arrays
    )
    assert actual == [1.0, -1.0, 0.0, 0.0]


def test_csv_fields_match_the_standard_library(apply):
    # Generate random synthetic records, most of them malformed.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('"",,ab \\\né', k=rng.randrange(1, 9))) for _ in range(5000)
    ]

    def parse_fields(text):
        fields = csv_text.split_fields(text)
        return when(
            csv_text.is_fully_parsed(text, fields), transform(fields, csv_text.unquote)
        )

    def parse_with_stdlib(text):
        field_pattern = r'("([^"]|"")*"|[^",\n]*)'
        return (
            next(csv.reader([text]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", text)
            else None
        )

    assert apply(parse_fields, "string", texts) == [
        parse_with_stdlib(text) for text in texts
    ]


def decode_in_python(text, data_type):
    """Normalize string quoting, parse as strict JSON and validate against ``data_type``."""

    def normalize_quotes(match):
        chars = re.findall(r"\\.|.", match.group()[1:-1], re.DOTALL)
        return '"' + "".join({"\\'": "'", '"': '\\"'}.get(c, c) for c in chars) + '"'

    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else None

    def matches_type(value, dtype):
        if isinstance(dtype, MapType):
            return type(value) is dict and all(
                matches_type(v, dtype.valueType) for v in value.values()
            )
        if isinstance(dtype, ArrayType):
            return type(value) is list and all(
                matches_type(v, dtype.elementType) for v in value
            )
        if isinstance(dtype, IntegerType):
            return type(value) is int and -(2**31) <= value < 2**31
        return type(value) is str

    string_pattern = re.compile(r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'""", re.DOTALL)
    try:
        value = json.loads(
            string_pattern.sub(normalize_quotes, text),
            object_pairs_hook=reject_duplicate_keys,
        )
    except ValueError:
        return None
    return value if matches_type(value, data_type) else None


@pytest.mark.parametrize(
    ("column", "seeds"),
    [
        ("sales_rank", awkward.SALES_RANK_TEXTS),
        ("categories", awkward.CATEGORY_TEXTS),
        ("related", awkward.RELATED_TEXTS),
    ],
)
def test_literal_decoding_matches_strict_json(apply, column, seeds):
    # Generate synthetic fuzz inputs by mutating each seed at random positions.
    rng = random.Random(2)
    texts = [seed for seed in seeds if seed]
    for seed in [
        seed for seed in texts if len(seed) < 100 and "\\ud" not in seed
    ] * 200:
        position = rng.randrange(len(seed))
        inserted = rng.choice([*"'\"\\,:[]{} 0-nx", ""])
        texts.append(seed[:position] + inserted + seed[position + rng.randrange(2) :])
    data_type = PRODUCTS.schema[column].dataType
    expected = [decode_in_python(text, data_type) for text in texts]
    assert 100 < sum(value is not None for value in expected) < len(texts) - 100
    assert apply(lambda x: decode_literal(x, data_type), "string", texts) == expected
