from datetime import timedelta

from tests.support import RECEIVED_AT
from tests.worked import JAN, WorkedExample, run, unfinished

_INT32_MAX = 2**31 - 1


def rule_summary():
    logs = {
        "1/p": run("A", _INT32_MAX, 1) * 2,
        "2/p": run("a", 0, 3),
        "q": run("A", 2, 0) + run("", 4, 1),
    }
    expected = [
        ("A", 3, 2, 1, 2**32, 2, 2**-31),
        ("a", 1, 1, 1, 0, 3, None),
        ("", 1, 1, 1, 4, 1, 0.25),
    ]
    return WorkedExample(expected, logs=logs)


def project_summary():
    logs = {"1/tie": run("a", 0, 2) + run("B", 0, 1), "2/tie": run("B", 0, 1)}
    logs |= {"open": unfinished("A"), "idle": run("A", 0, 0), "fine": run("A", 5, 0)}
    expected = [
        ("tie", 2, 3, 2, 0, 4, "issues", "B"),
        ("open", 1, 0, 0, 0, 0, "no_runs", None),
        ("idle", 1, 1, 1, 0, 0, "no_entry_points", None),
        ("fine", 1, 1, 1, 5, 0, "clean", None),
    ]
    return WorkedExample(expected, logs=logs)


def top_projects_per_rule():
    logs = {f"p{i:02}": run("A", 1, 2) * 2 for i in range(2, 13)}
    tied_rows = [("A", rank, f"p{rank:02}", 2) for rank in range(2, 11)]
    return WorkedExample(
        [("A", 1, "z", 3), *tied_rows],
        logs=logs | {"z": run("A", 1, 3) + run("B", 1, 0)},
    )


def issue_rollup():
    catalog = [("A", "java", "sql", "high", True), ("B", "java", "sql", None, True)]
    expected = [
        (3, "java", "sql", "high", 3, 2, 21, 42),
        (3, "java", "sql", "unknown", 1, 1, 100, 0),
        (3, "unknown", "unknown", "unknown", 1, 1, 0, 7),
        (2, "java", "sql", None, 4, 2, 121, 42),
        (2, "unknown", "unknown", None, 1, 1, 0, 7),
        (1, "java", None, None, 4, 2, 121, 42),
        (1, "unknown", None, None, 1, 1, 0, 7),
        (0, None, None, None, 5, 2, 121, 49),
    ]
    logs = {"p": run("A", 1, 2) + run("B", 100, 0) + run("a", 0, 7)}
    return WorkedExample(
        expected, logs=logs, rule_catalog=catalog, rule_history=[("q", "A", 10, 20)] * 2
    )


def rule_durations():
    """Twenty runs take 1.9 to 20.9 ms, one has no end time, and one has a negative duration."""
    end_times = [
        JAN + timedelta(microseconds=1000 * millis + 900) for millis in range(1, 21)
    ]
    runs = [("A", end) for end in [*end_times, None]] + [
        ("B", JAN - timedelta(microseconds=1))
    ]
    lines = [
        (f"{log_id}", f"{log_id}", line_number, line, event_time, RECEIVED_AT)
        for log_id, (rule, end) in enumerate(runs)
        for line_number, (line, event_time) in enumerate(
            zip(run(rule, 1, 0), [JAN, None, end])
        )
    ]
    expected = [("A", 21, 20, 210, 10, 19, 20), ("B", 1, 0, None, None, None, None)]
    return WorkedExample(expected, log_lines=lines)


def issue_count_outliers():
    """Rule B is at exactly 3x its baseline rate, C has too few issues, and D has no baseline."""
    logs = {
        "p": run("A", 4, 5)
        + run("A", 5, 5)
        + run("B", 10, 10)
        + run("C", 1, 9)
        + run("D", 1, 99),
        "q": run("A", 3, 1) + run("B", 3, 1) + run("C", 9, 0) + run("D", 0, 0),
    }
    return WorkedExample([("A", "p", 9, 10, 3.0)], logs=logs)


def rule_result_changes():
    logs = {
        "z/p": run("Same", 1, 1) * 2 + run("A", 1, 0),
        "a/p": run("Same", 2, 2) + run("A", 2, 0) + run("B", 0, 0),
        "b/p": ["no runs"],
    }
    expected = [
        ("p", "z/p", "a/p", "A", "changed", 1, 0, 2, 0),
        ("p", "z/p", "a/p", "B", "appeared", None, None, 0, 0),
        ("p", "a/p", "b/p", "Same", "vanished", 2, 2, None, None),
        ("p", "a/p", "b/p", "A", "vanished", 2, 0, None, None),
        ("p", "a/p", "b/p", "B", "vanished", 0, 0, None, None),
    ]
    return WorkedExample(expected, logs=logs, times={"a/p": JAN, "b/p": JAN})


def rule_baseline_comparison():
    logs = {
        "up": run("A", 1, 3),
        "down": run("A", 1, 1) * 3,
        "same": run("A", 1, 2) + run("A", 1, 0),
    }
    history = [(project, "A", 1, 2) for project in ("up", "up", "down", "same", "old")]
    expected = [("A", 1, 1, 1, 0, 1), ("B", 0, 0, 0, 1, 0)]
    return WorkedExample(
        expected, logs=logs | {"old": run("B", 1, 0)}, rule_history=history
    )


def rule_catalog_drift():
    catalog = [
        (rule, "java", "sql", None, True) for rule in ("Runs", "Stopped", "Never")
    ]
    return WorkedExample(
        [
            ("New", "unlisted", 2, 0),
            ("Stopped", "stopped", 0, 1),
            ("Never", "never_ran", 0, 0),
        ],
        logs={"p": run("Runs", 1, 0) + run("New", 1, 0) * 2 + unfinished("Never")},
        rule_catalog=catalog,
        rule_history=[("p", "Stopped", 1, 0)],
    )


def _make_logs_with_issues(rules_by_project: dict[str, str]) -> dict[str, list[str]]:
    return {
        project: [line for rule in rules for line in run(rule, 1, 1)]
        + run("Quiet", 1, 0)
        for project, rules in rules_by_project.items()
    }


def regression_project_cover():
    logs = _make_logs_with_issues({"b": "ABC", "a": "ABD", "c": "CE", "d": "A"})
    expected = [(1, "a", 3, 3), (2, "c", 2, 5), (3, "old", 1, 6)]
    return WorkedExample(
        expected, logs=logs, rule_history=[("old", "F", 1, 1), ("older", "G", 1, 0)]
    )


def rule_cofiring_groups():
    """A and B co-fire in 3 of 10 projects, B and C in 2 of 5, D and E in 2 of 7, F and G in 1 of 1."""
    rule_sets = ["AB"] * 3 + ["A"] * 5 + ["BC"] * 2 + ["DE"] * 2 + ["D"] * 5 + ["FG"]
    singleton_groups = [(rule, rule, 1, 0) for rule in "DEFG"]
    expected = [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1), *singleton_groups]
    return WorkedExample(
        expected,
        logs=_make_logs_with_issues(
            {f"p{i}": rules for i, rules in enumerate(rule_sets)}
        ),
    )
