"""A small edge-case dataset. All names, IDs and malformed lines are synthetic test data."""

from datetime import datetime, timedelta

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
NOON = datetime(2025, 3, 1, 12)


def _make_event(event_id, op, src, dst, made=timedelta(), delay=timedelta(seconds=1)):
    return event_id, NOON + made, NOON + made + delay, op, src, dst


_ARTICLE_LINES = [
    "\N{BYTE ORDER MARK}9\tMarked",
    *("1\tOne", "1\tAlso one", "01\tLeading zero", " 1\tPadded", "\tEmpty id", "2\t"),
    *(
        '3\t"Quoted\tspare',
        "4\t\N{GRINNING FACE}",
        "4\t\N{FULLWIDTH TILDE}",
        "5\tFive",
        "5\tFive",
    ),
    *("6\tRing", "7\tRing", "8\tUnlinked", "10\tSink", "", "no tab"),
]
_LINK_LINES = [
    *(f"1\t{dst}" for dst in ("2", "3", "4", "5", "01", " 1", "", "10", "6")),
    *(f"{src}\t1" for src in ("2", "3", "4", "5", "01", "", "1")),
    *["2\t3"] * 12,
    *(
        "3\t4\tspare\t",
        "3\t4",
        "6\t7",
        "7\t6",
        "5\tgone",
        "5\tgone",
        "gone\t5",
        "4\tgone",
        "\t",
    ),
    *("", "", "1 2"),
]

EDGE_CASE_TABLES = {
    "nodes": [
        *((1, 5), (1, 7), (2, None), (2, None), (3, INT_MIN), (4, None), (4, -3)),
        *((6, INT_MAX), (20, None), (21, None), (30, 7), (-5, 7)),
    ],
    "arcs": [
        *(
            (1, 2, 4),
            (1, 2, 4),
            (1, 2, 9),
            (1, 3, 4),
            (1, 10, 4),
            (1, 1, 0),
            (1, 7, None),
        ),
        *(
            (2, 4, 1),
            (3, 4, 1),
            (10, 4, 1),
            (4, 5, 0),
            (5, 4, 0),
            (3, 5, 1),
            (2, 3, -1),
        ),
        *(
            (5, 6, INT_MAX),
            (6, 8, INT_MAX),
            (8, 1, 2),
            (4, 9, 3),
            (1, 9, 50),
            (-5, 2, 1),
        ),
        *((20, 21, -2), (21, 20, 1), (21, 22, 5)),
        *[(10, 4, 7)] * 12,
    ],
    "node_labels": [
        (1, "100% A"),
        (2, ""),
        (3, "null"),
        (4, " [x], y "),
        (6, "\\"),
        (99, "Spare"),
    ],
    "depots": [(1,), (1,), (2,), (3,), (404,)],
    "trip_stops": [
        *(
            (1, 1, 1),
            (1, 2, 2),
            (1, 2, 2),
            (1, 9, 4),
            (2, 5, 404),
            (3, 1, None),
            (3, 2, 2),
        ),
        *((4, 1, 1), (4, 2, 1), (4, 3, 9), (5, 1, 2), (5, 2, 2), (6, 1, 1), (6, 2, 7)),
        *(
            (7, INT_MIN, 1),
            (7, -1, 10),
            (7, 0, 4),
            (7, 4095, 5),
            (7, 4096, 6),
            (7, INT_MAX, 8),
        ),
        *((8, 1, 8), (8, 5000, None), (8, 9000, 5), (9, 1, 6), (9, 2, None)),
        *((10, 1, 1), (10, 2, 2)),
    ],
    "article_lines": [(line,) for line in _ARTICLE_LINES],
    "link_lines": [(line,) for line in _LINK_LINES],
    "link_events": [
        *[_make_event(1, "remove", "2", "3")] * 3,
        _make_event(3, "add", "8", "1"),
        _make_event(2, "remove", "8", "1"),
        _make_event(4, "add", "1", "2", made=timedelta(hours=12)),
        _make_event(5, "remove", "1", "2", delay=timedelta(hours=24)),
        _make_event(6, "add", "gone", "", delay=timedelta(hours=24, microseconds=1)),
        _make_event(7, "remove", "8", "8"),
        _make_event(8, "ADD", "8", "2"),
        _make_event(9, None, "8", "2"),
        _make_event(10, "add", None, "2"),
        (11, None, NOON, "add", "8", "3"),
        _make_event(12, "add", "3", "4"),
    ],
    "article_topics": [
        *(
            ("1", "art"),
            ("1", "art"),
            ("1", "law"),
            ("2", "law"),
            ("10", "sea"),
            ("5", "art"),
        ),
        *(("gone", "lost"), (None, "art"), ("3", None)),
    ],
    "rank_sources": [("2",), ("2",), ("3",), ("10",), ("gone",), (None,)],
    "people": [
        *(
            ("a", "Ann", 40),
            ("a", "Abe", 40),
            ("a", None, 40),
            ("a", "Al", None),
            ("A", "Big", 31),
        ),
        *(
            ("b", None, None),
            ("b", None, None),
            ("c", "Cy", 999),
            ("d", "Di", 30),
            ("e", "", -1),
        ),
        *(
            ("f", "Flo", INT_MIN),
            ("f", "Fay", None),
            ("", "Blank", 50),
            ("g", "Gil", 33),
        ),
        *((None, "Nobody", 20), (None, "Nobody", 20)),
    ],
    "relations": [
        *(
            ("a", dst, "friend")
            for dst in ("b", "c", "d", "e", "", "A", "a", "zed", None)
        ),
        *(
            ("b", "a", "friend"),
            ("b", "c", "friend"),
            ("d", "c", "friend"),
            ("c", "e", None),
        ),
        *(
            ("e", "f", "Friend"),
            (None, "a", "follow"),
            (None, None, None),
            ("zed", "a", "follow"),
        ),
        *(
            ("c", "a", "follow"),
            ("a", "a", "follow"),
            ("e", "a", "follow"),
            ("a", "c", "follow"),
        ),
        *[("b", "a", "follow")] * 10,
    ],
}
