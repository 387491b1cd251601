"""A synthetic shop dataset of edge cases. The malformed text is intentional."""

import itertools
import math

from tests.helpers import records

NAN, INF = math.nan, math.inf
NEW_YEAR_2014 = 1388534400.0
# WIDE_LETTER sorts before EMOJI in code point order, but after it in UTF-16 order.
WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{GRINNING FACE}"


def _make_cyclic_rows(num_rows, **columns):
    """Build rows by cycling through each column's values to cover many combinations."""
    cycles = [itertools.cycle(values) for values in columns.values()]
    return [dict(zip(columns, map(next, cycles), strict=True)) for _ in range(num_rows)]


_IDS = [
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "a",
    " A",
    "",
    "NA",
    "007",
    WIDE_LETTER,
    EMOJI,
]

REVIEWS = 2 * _make_cyclic_rows(
    150,
    reviewer_id=["u1", "u1", "u1", "U1", "u2", "u3", None, "", "null", "u1 ", "u4"],
    asin=[*"AAAABCDa", " A", None, "", "NA", "gone", "007", EMOJI, "B", "Z"],
    reviewer_name=["Ann", None, "N/A", " N/A", "é", "e\N{COMBINING ACUTE ACCENT}"],
    helpful=[
        *(
            "[1, 2]",
            "[0, 0]",
            "[7, 3]",
            "[999999999, 000000001]",
            "[1234567890, 1]",
            "[1,2]",
        ),
        *("[1, 2]\n", " [1, 2]", "[-1, 2]", "[١, ٢]", "[3]", "", None),
    ],
    review_text=["x" * 63, "x" * 64, "x" * 5000 + "a", "x" * 5000 + "b", "", None, " "],
    overall=[5.0, 4.0, 1.0, 0.0, -0.0, None, NAN, INF, 3.0],
    summary=["fine", "nan", None, "None"],
    unix_review_time=[
        NEW_YEAR_2014,
        1404172800.0,
        0.0,
        -1.0,
        None,
        NAN,
        -INF,
        1341100800.0,
    ],
) + [
    {"reviewer_id": "blank"},
    {"reviewer_id": "zero", "asin": "E", "overall": 0.0},
    {"reviewer_id": "silent", "asin": "F", "overall": NAN},
    {
        "reviewer_id": "once",
        "asin": "only",
        "overall": 2.0,
        "unix_review_time": NEW_YEAR_2014,
    },
    {},
]

PRODUCTS = _make_cyclic_rows(
    len(_IDS) + 6,
    asin=[*_IDS, "H", "I", "J", "K", "L", "QZ0ISMRNQH"],
    sales_rank=[
        {"Books": 5},
        {"Toys": 7, "Books": 2**31 - 1},
        None,
        {},
        {"": 3},
        {"Toys": None},
    ],
    categories=[
        [["Books", "Art"], ["Books", "Art", "Maps"], ["Toys", "Art"]],
        [["Books"]],
        [["Toys"], None, []],
        [["Books", None, "Lost"], ["Books", "", "Lost"]],
        [[""], ["Later"]],
        None,
        [],
        [[]],
        [None],
        [[None]],
        [[" "], ["books"]],
    ],
    title=["Red  Piano", "", None, "unknown", "  "],
    price=[10.0, 20.0, None, 80.0, 0.0, NAN, INF, 999.99, 999.98],
    related=[
        {
            "also_viewed": ["B", "B", "C", "D", "Z", None, "A"],
            "also_bought": ["B", "gone"],
        },
        {"also_viewed": ["Z"]},
        None,
        {"also_viewed": [], "also_bought": ["A", "E"]},
        {"also_viewed": ["C"], "Also_Viewed": ["A"]},
        {},
        {"also_viewed": None},
        {"also_viewed": [None], "": []},
        {"bought_together": ["", "a", EMOJI]},
    ],
    brand=[None, "", "Acme"],
)

SALES_RANK_TEXTS = [
    *(
        "{'Books': 5}",
        " { \"Kids' Art\" :\t-0 ,\n'b': -2147483648 } ",
        "{}",
        None,
        "nan",
        "",
    ),
    *(
        "{'a': 2147483648}",
        "{'a': 1, 'b': 99999999999999999999}",
        "{'a': 1.0}",
        "{'a': 1e2}",
    ),
    *(
        "{'a': 01}",
        "{'a': +1}",
        "{'a': '1'}",
        "{'a': None}",
        "{'a': null}",
        "{'a': true}",
    ),
    *(
        "{'a': 1, \"a\": 2}",
        r"{'a': 1, '\u0061': 2}",
        "{'a': 1,}",
        "{'a': 1} x",
        "{'a': 1}{}",
    ),
    *(
        "{'a'",
        "{a: 1}",
        "{1: 1}",
        "[]",
        " ",
        f"{{'{EMOJI}': 1, '{WIDE_LETTER}': 2, '': 3}}",
    ),
]
CATEGORY_TEXTS = [
    *(
        "[['Books', 'Art']]",
        "[['Books']]",
        '[["Kids\' Art"], []]',
        "[['']]",
        "[[]]",
        "[]",
    ),
    *(
        r"""[['Maker\'s 12" Rules', "it\'s \"x\""]]""",
        r"[['caf\u00e9\n\\', '\ud83d\ude00\/']]",
    ),
    *("[['Odds, Ends [Misc]', '&amp;']]", "[[], ['Second']]", "[['NA']]", None, "NULL"),
    *(
        "[[u'a']]",
        r"[['\xe9']]",
        r"[['\a']]",
        "[['a\tb']]",
        "[['a', None]]",
        "[null]",
        "['a']",
    ),
    *(
        "[[1]]",
        "[[['a']]]",
        "[['a']",
        "[['a' 'b']]",
        "[['a'],]",
        "__import__('os')",
        "(('a',),)",
    ),
    *("[['a\"]]", "[['Books']]\n"),
]
RELATED_TEXTS = [
    *(
        "{'also_viewed': ['A', 'Z', 'A'], 'also_bought': []}",
        "{'also_viewed': ['Z']}",
        "{}",
    ),
    *(
        "{'also_viewed': []}",
        "{'x': ['NA']}",
        "{'x': None}",
        "{'x': [None]}",
        "{'x': 'A'}",
    ),
    *("{'x': ['A'], 'x': ['B']}", None, "{'x': [" + ", ".join(["'A'"] * 5000) + "]}"),
]

PRODUCTS_RAW = [
    *_make_cyclic_rows(
        90,
        asin=["A", "B", "A", "C", None, "", "NA", "D", "007", "unreviewed"],
        sales_rank=SALES_RANK_TEXTS,
        im_url=["img", None, "#N/A"],
        categories=CATEGORY_TEXTS,
        title=["Piano", "", None, "<NA>"],
        description=["y" * 100, None],
        price=[0.125, 0.135, None, NAN, 30.0, -INF, 0.0],
        related=RELATED_TEXTS,
    ),
    *_make_cyclic_rows(3, asin=["same"], price=[None, NAN, INF]),
    *_make_cyclic_rows(2, asin=["zeros"], price=[0.0, -0.0]),
    *_make_cyclic_rows(2, asin=["moved"], title=["x", None], brand=[None, "x"]),
]

PRODUCT_PROCESSED = _make_cyclic_rows(
    700,
    asin=[f"P{number}" for number in range(700)],
    title=[
        *(" Red  PIANO ", "red\tpiano rice,", "", None),
        *("ÉCLAIR İSTANBUL ΟΔΟΣ ẞ", "Piano piano", "a\xa0b"),
    ],
    category=[
        "Books",
        "Books",
        "books",
        "",
        None,
        " ",
        EMOJI,
        WIDE_LETTER,
        "Toys",
        "Books",
    ],
)

_VALID_FEATURES = [
    [float((row * (column + 3)) % 7) for column in range(12)] for row in range(6)
]
_INVALID_FEATURES = [
    None,
    [],
    [1.0] * 11,
    [1.0] * 13,
    *([1.0] * 11 + [invalid] for invalid in (None, NAN, -INF)),
]
EXAMPLES = _make_cyclic_rows(
    91,
    example_id=[-(2**63), *range(89), 2**63 - 1],
    features=_VALID_FEATURES + _INVALID_FEATURES,
    overall=[1.0, 5.0, 4.0, 5.0, None, NAN, INF],
)

_REVIEW_HEADER = "reviewer_id,asin,helpful,review_text,overall,unix_review_time"
REVIEW_CSV = [
    *records(
        "a.csv",
        _REVIEW_HEADER,
        'u1,A,"[1, 2]","say ""hi"",\r\nthen \\",5,1388534400',
        'new,007,"[3, 4]", padded ,+.5E1,1.e3',
        '"new","N/A","","""","NaN",""',
        f'u2,B,,"{"long, " * 20000}{chr(34) * 20000}",1e999,-0',
        f'{EMOJI},{EMOJI},,"{EMOJI},",,',
        ",,,,,",
        "",
        _REVIEW_HEADER,
        "u1,A,,x,5",
        "u1,A,,x,5,1,",
        'u1,A,,"cut off',
        'u1,A,,12" rule,5,1',
        'u1,A,,"x"y,5,1',
        'u1,A,, "x",5,1',
        'u1,A,,x,5,"',
        "u1,A,,bare\nbreak,5,1",
        "u1,A,,x,5,1\r",
        *(
            f"u1,A,,x,{number},1"
            for number in (" 5", "5d", "0x10", "inf", ".", "1e", "٥", '"5\n"')
        ),
        "u1,A,,x,5,soon",
    ),
    *records(
        "b.csv", '"overall",extra,"asin",asin,Reviewer_ID,reviewer_id', "4,x,A,B,no,u3"
    ),
    *records("header-only.csv", _REVIEW_HEADER),
    *records("headless.csv", "u1,A,,x,5,1", 'also "bad', first=1),
    *records("bad-header.csv", 'reviewer_id,"asin', "u1,A"),
    *records("blank-header.csv", "", "", "x", "x,y"),
]

_PRODUCT_HEADER = "asin,sales_rank,categories,title,price,related"
PRODUCT_CSV = [
    *records(
        "1.csv",
        _PRODUCT_HEADER,
        "A,,,first,1,",
        "B,{'Toys': 1},[['Toys']],only,2,\"{'x': ['A', 'A'], 'y': []}\"",
        "N,,,new,1e999,",
        ",,,no id,1,",
        "NA,,,token id,1,",
        "C,,,bad price,free,",
    ),
    *records(
        f"{WIDE_LETTER}.csv",
        _PRODUCT_HEADER,
        *(f"A,,,version {number},3," for number in range(1, 11)),
        "A,{'a': None},,undecodable rank,4,",
        "B,,[[,undecodable categories,4,",
        "C,,,undecodable links,4,{'x': 1}",
        "D,,,earlier file,5,",
    ),
    *records(f"{EMOJI}.csv", "title,asin", "later file,D"),
    *records("2.csv", "E,,,headless,1,", first=1),
]

TABLES = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "products_raw": PRODUCTS_RAW,
    "product_processed": PRODUCT_PROCESSED,
    "ml_features_train": EXAMPLES,
    "ml_features_test": EXAMPLES[:40],
    "review_csv": REVIEW_CSV,
    "product_csv": PRODUCT_CSV,
}
