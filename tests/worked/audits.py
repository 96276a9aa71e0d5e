from tests.worked import FEB, JAN, MAR, WorkedExample, run, unfinished

# (line number, text, arrival time). Line 2 arrives three times, after line 5; 3, 4, 7 are missing.
_RECEIVED_LINES = [
    (1, "a", JAN),
    *[(2, None, MAR)] * 3,
    (5, "b", FEB),
    (6, "c", FEB),
    (8, "d", MAR),
]
_RECEIVED_ROWS = [
    ("p", "p", line_number, line, None, received_at)
    for line_number, line, received_at in _RECEIVED_LINES
]


def log_delivery_audit():
    return WorkedExample([("p", 5, 2, 3, 1, 1)], log_lines=_RECEIVED_ROWS)


def log_line_gaps():
    return WorkedExample([("p", 3, 4), ("p", 7, 7)], log_lines=_RECEIVED_ROWS)


def log_protocol_audit():
    begin, issues, done = run("A", 1, 1)
    log = [issues, done, begin, *unfinished("a"), issues, done, begin, issues]
    expected = [
        ("p", 1, "stray_issues", None),
        ("p", 2, "stray_done", None),
        ("p", 4, "ignored_begin", "A"),
        ("p", 5, "foreign_issues", "A"),
        ("p", 5, "overwritten_issues", "A"),
    ]
    return WorkedExample(expected, logs={"p": log})


def log_error_groups():
    logs = {
        "1/p": [
            *unfinished("A"),
            "12:00 [ERROR]  line 10 of 2 ",
            "[error] line 1 of 2",
        ],
        "2/p": [*unfinished("A"), "[ERROR] line 7 of 333"],
        "q": ["[ERROR]", None, *unfinished("A"), "[ERROR] line 1 of 1"],
    }
    expected = [("line # of #", "A", 3, 2, JAN, FEB), ("", "(none)", 1, 1, None, None)]
    return WorkedExample(expected, logs=logs, times={"1/p": FEB, "2/p": JAN})


def unfinished_rule_blocks():
    logs = {
        "a/p": [
            "[ERROR] before",
            *run("A", 1, 0),
            *unfinished("B"),
            "[ERROR] 1",
            " [ERROR] 2",
            None,
        ],
        "a/q": ["[ERROR] [INFO] rule: C, entrypoints: "],
        "a/r": run("A", 1, 0),
    }
    return WorkedExample(
        [("a/p", "p", "B", 5, 4, " [ERROR] 2"), ("a/q", "q", "C", 1, 0, None)],
        logs=logs,
    )
