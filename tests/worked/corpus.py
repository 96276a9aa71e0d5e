from datetime import date, datetime

from tests.worked import FEB, JAN, MAR, WorkedExample, files


def listing_parse_audit():
    listings = {
        "dirty": [None, "", " \t", "a.cs ", "v1.2/Makefile", "1 x", "2 x", "3 X"],
        "clean": ["a.cs"],
    }
    return WorkedExample(
        [("dirty", 8, 1, 2, 1, 1, 1), ("clean", 1, 0, 0, 0, 0, 0)], listings
    )


def listing_changes():
    """The listing with a null timestamp sorts first; the path breaks the January tie."""
    listings = {
        "z/r": [None],
        "b/r": ["1 A", "1 k"],
        "a/r": ["1 a", "2 k", "3 k"],
        "a/s": ["x"],
    }
    expected = [
        ("r", "z/r", "a/r", "a", "added"),
        ("r", "z/r", "a/r", "k", "added"),
        ("r", "a/r", "b/r", "a", "removed"),
        ("r", "a/r", "b/r", "A", "added"),
    ]
    return WorkedExample(expected, listings, times={"a/r": JAN, "b/r": JAN})


def duplicate_listings():
    listings = {
        "a": ["x", "y"],
        "b": ["1 y", "2 x", "x"],
        "c": ["x"],
        "d": [""],
        "e": [None],
    }
    return WorkedExample([("a", "a", "b", 2)], listings, times={"a": JAN})


def route_by_marker():
    listings = {
        "a/r": ["pom.xml", "POM.xml", "m/build.gradle", "pomaxml"],
        "b/r": ["1 pom.xml"],
    }
    listings["a/s"] = ["buıld.gradle.\N{KELVIN SIGN}tſ"]
    expected = [
        ("pom", "pom.xml", "r"),
        ("pom", "POM.xml", "r"),
        ("gradle", *listings["a/s"], "s"),
    ]
    return WorkedExample(expected, listings)


_HISTORY = {
    "0/r": ["pom.xml"],
    "1/r": ["POM.XML"],
    "2/r": ["pom.xml", "build.gradle"],
    "3/r": [None],
    "4/r": ["pom.xml"],
    "1/s": ["x"],
    "2/s": ["pom.xml"],
}
_HISTORY_TIMES = {"1/r": JAN, "2/r": FEB, "3/r": FEB, "4/r": MAR}


def build_tool_history():
    expected = [
        ("r", 1, "pom", 2, None, FEB, False),
        ("r", 2, "gradle+pom", 1, FEB, FEB, False),
        ("r", 3, "none", 1, FEB, MAR, False),
        ("r", 4, "pom", 1, MAR, None, True),
        ("s", 1, "none", 1, None, None, False),
        ("s", 2, "pom", 1, None, None, True),
    ]
    return WorkedExample(expected, _HISTORY, times=_HISTORY_TIMES)


def build_tool_migrations():
    expected = [
        ("pom", "gradle+pom", 1, 1),
        ("gradle+pom", "none", 1, 1),
        ("none", "pom", 2, 2),
    ]
    return WorkedExample(expected, _HISTORY, times=_HISTORY_TIMES)


def build_tool_combinations():
    listings = {
        "1/a": ["pom.xml"],
        "2/a": ["build.gradle", "build.gradle.kts"],
        "b": ["pom.xml"],
    }
    listings |= {"c": ["m/pom.xml"], "d": [None]}
    return WorkedExample(
        [("gradle+pom", 1, 0.25), ("pom", 1, 0.25), ("none", 2, 0.5)], listings
    )


def nested_build_roots():
    listings = {
        "r": ["a/a/pom.xml", "c/pom.xml", "b/POM.XML", "b/POM.XML", "./build.gradle"],
        "s": ["m/build.gradle", "build.gradle.kts"],
    }
    return WorkedExample([("r", "pom", "b", 3), ("r", "gradle", ".", 1)], listings)


def build_module_tree():
    listings = {
        "r": [
            "pom.xml",
            "ab/x",
            "a/pom.xml",
            "a/build.gradle",
            "a/b/x",
            "a/b/c/composer.json",
        ],
        "s": ["outside", "m/POM.XML"],
    }
    expected = [
        ("r", "", None, 0, 2),
        ("r", "a/", "", 1, 3),
        ("r", "a/b/c/", "a/", 2, 1),
        ("s", "m/", None, 0, 1),
    ]
    return WorkedExample(expected, listings)


def directory_rollup():
    listings = {
        "1/r": ["x.cs", "a/b/y.cs", "a/b/Z.CS", ""],
        "2/r": ["x.cs", "a//w"],
        "s": [None],
    }
    expected = [
        ("r", "", 0, 4, 1, 2),
        ("r", "a/", 1, 3, 0, 1),
        ("r", "a/b/", 2, 2, 2, 1),
        ("r", "a//", 2, 1, 1, 0),
    ]
    return WorkedExample(expected, listings)


def repo_language_profile():
    listings = {
        "r": [*files(2, ".js"), *files(2, ".java"), "a.min.js", "a.min.js"],
        "s": ["A.CS"],
    }
    expected = [
        ("r", "java", 2, 0.4, True),
        ("r", "js", 2, 0.4, False),
        ("r", "minified", 1, 0.2, False),
    ]
    return WorkedExample(expected, listings)


def top_repos_per_language():
    listings = {f"r{i:02}": ["pom.xml", "a.cs"] for i in range(2, 23)}
    listings |= {
        "z": ["build.gradle", *files(2, ".cs")],
        "unbuildable": files(9, ".cs"),
    }
    tied_rows = [("csharp", rank, f"r{rank:02}", 1) for rank in range(2, 21)]
    return WorkedExample([("csharp", 1, "z", 2), *tied_rows], listings)


def language_by_build_tool():
    """The Maven repositories have 2 to 11 files."""
    listings = {
        f"r{count}": ["pom.xml", *files(count, ".java")] for count in range(1, 11)
    }
    expected = [("pom", "java", 10, 65, 6, 10), ("none", "none", 1, 0, 0, 0)]
    return WorkedExample(expected, listings | {"empty": [None]})


def extension_monthly_reach():
    listings = {
        "1/a": ["x.cs", "x.cs", "y."],
        "1/b": [None],
        "2/a": ["x.CS"],
        "3/c": ["x.cs"],
    }
    times = {
        "1/a": datetime(2025, 1, 31, 23, 59),
        "1/b": JAN,
        "2/a": datetime(2025, 2, 1),
    }
    expected = [
        (date(2025, 1, 1), "cs", 2, 1, 0.5),
        (date(2025, 1, 1), "", 1, 1, 0.5),
        (date(2025, 2, 1), "CS", 1, 1, 1.0),
    ]
    return WorkedExample(expected, listings, times=times)


def extension_cooccurrence():
    """A pair in 3 of 300 repositories meets the 1% minimum support; a pair in 2 does not."""
    listings = {f"r{i}": [None] for i in range(300)}
    listings |= {
        "r0": ["x.a", "x.B", "x.c"],
        "r1": ["x.a", "x.B", "x.c"],
        "r2": ["x.a", "x.B"],
    }
    return WorkedExample([("B", "a", 3, 75.0)], listings | {"r3": ["x.a", "y.a"]})


def file_name_index():
    repos = [f"r{i:03}" for i in range(101)]
    listings = dict.fromkeys(repos, ["a/name", "b/name", "folder/"]) | {"s": ["Name"]}
    return WorkedExample(
        [("name", 1, repos[:100]), ("name", 2, ["r100"]), ("Name", 1, ["s"])], listings
    )


def frequent_root_file_sets():
    """An itemset in 4 of 200 repositories meets the 2% minimum support; one in 3 does not."""
    listings = {f"r{i}": ["sub/a"] for i in range(200)}
    listings |= dict.fromkeys(["r0", "r1", "r2"], ["a", "B", "c"]) | {
        "r3": ["a", "B"],
        "r4": ["a"],
    }
    return WorkedExample([("a", 1, 5), ("B", 1, 4), ("B/a", 2, 4)], listings)
