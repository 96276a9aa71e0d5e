from tests.worked import APR, FEB, JAN, MAR, WorkedExample, files, run, unfinished


def analysis_coverage():
    listings = dict.fromkeys("abc", ["pom.xml"]) | {
        "d": ["pom.xml", "build.gradle"],
        "e": [None],
    }
    logs = {"b.log": unfinished("A"), "c": run("A", 1, 0), "d.log": run("A", 1, 1)}
    expected = [("pom", 4, 3, 2, 1), ("gradle", 1, 1, 1, 1), ("none", 1, 0, 0, 0)]
    return WorkedExample(expected, listings, logs | {"e.log.log": run("A", 1, 1)})


def analysis_backlog():
    """Both ``tie`` logs have the same timestamp, so the greater path is treated as the latest."""
    listings = dict.fromkeys(["new", "tie", "stale", "fresh", "untimed"], ["A.cs"]) | {
        "x": ["a.js"]
    }
    logs = dict.fromkeys(
        ["1/tie.log", "stale.log", "1/fresh.log", "untimed.log"], run("A", 1, 0)
    )
    logs |= dict.fromkeys(["2/tie.log", "2/fresh.log"], unfinished("A"))
    times = dict.fromkeys(
        ["1/tie.log", "2/tie.log", "stale.log", "1/fresh.log", "fresh"], JAN
    )
    times |= dict.fromkeys(["tie", "stale", "untimed"], FEB)
    expected = [
        ("new", "never", None, None),
        ("tie", "unfinished", FEB, JAN),
        ("stale", "stale", FEB, JAN),
    ]
    return WorkedExample(expected, listings, logs, times)


def issue_density():
    listings = {
        "a": [*files(3, ".cs"), "x.js"],
        "b": files(2, ".cs"),
        "c": ["x.cs"],
        "d": ["x.js"],
    }
    logs = {
        "3/a.log": run("A", 1, 99),
        "1/a.log": run("A", 1, 1) * 2,
        "2/a.log": unfinished("A"),
    }
    logs |= {"b.log": run("A", 1, 1), "c.log": run("A", 1, 0), "d.log": run("A", 1, 0)}
    expected = [
        ("a", "csharp", 4, 2, 0.5, 1),
        ("b", "csharp", 2, 1, 0.5, 1),
        ("c", "csharp", 1, 0, 0.0, 3),
        ("d", "js", 1, 0, 0.0, 1),
    ]
    return WorkedExample(expected, listings, logs, {"1/a.log": JAN, "2/a.log": FEB})


def rule_coverage_gaps():
    catalog = [
        (rule, "java", "sql", None, rule != "Optional")
        for rule in ("A", "B", "C", "Optional")
    ]
    return WorkedExample(
        [("r", "B", "java", 2), ("r", "C", "java", 2)],
        {"r": [*files(2, ".java"), "a.min.js"], "never_analyzed": ["A.java"]},
        {"1/r.log": run("A", 0, 0), "2/r.log": run("b", 1, 0) + unfinished("C")},
        rule_catalog=[*catalog, ("J", "js", "xss", None, True)],
    )


def unfinished_rate_by_size():
    listings = {
        "three": files(3) * 2,
        "four": files(4),
        "seven": files(7),
        "none": [""],
        "x": ["a"],
    }
    logs = dict.fromkeys(["four.log", "unlisted.log"], unfinished("A"))
    logs |= dict.fromkeys(
        ["three.log", "1/seven.log", "2/seven.log", "none.log"], run("A", 1, 0)
    )
    return WorkedExample(
        [(0, 2, 1, 0.5), (2, 1, 0, 0.0), (4, 3, 1, 1 / 3)], listings, logs
    )


def unstable_rules():
    """Log 0 has no timestamp, so it matches no listing. Logs 1-3 share a file set; log 4 differs."""
    listings = {
        "1/r": ["1 a", "b"],
        "2/r": ["c"],
        "3/r": ["b", "2 a", "b", ""],
        "4/r": ["a"],
    }
    issue_counts = enumerate([9, 1, 2, 2, 9])
    logs = {
        f"{i}/r.log": run("A", i, count) + run(f"Only{i}", 1, 1)
        for i, count in issue_counts
    }
    times = {"1/r": JAN, "2/r": FEB, "3/r": FEB, "4/r": APR}
    times |= {"1/r.log": JAN, "2/r.log": FEB, "3/r.log": MAR, "4/r.log": APR}
    return WorkedExample([("A", 2, 1, 0.5)], listings, logs, times)
