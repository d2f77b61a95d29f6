"""Following a folder of growing logs; the lines are made up for the test."""

import os

import pytest

from tidelog.operators.rules import load_rules, rules_frame
from tidelog.plans.files import messages_of_runs
from tidelog.plans.follow import follow_log_folder
from tidelog.plans.rule_changes import direction_mix, preview_rule_change

RULE = {"alias": "door", "path_filter": r"door.*\.log", "regexp": r"card (\d+)", "groups": [1],
        "direction_first": "enter", "direction_second": "leave"}


@pytest.fixture(scope="module")
def rules(spark):
    return rules_frame(spark, [RULE])


def put(folder, name, text, age=1000):
    path = folder / name
    path.write_text(text)
    changed = 1_700_000_000 - age
    os.utime(path, None if age == 0 else (changed, changed))


def run(spark, tmp_path, rules):
    return follow_log_folder(spark, str(tmp_path / "logs"), rules, str(tmp_path / "out"), now="2024-01-01T00:00:00Z", still_seconds=600)


def taken(spark, tmp_path, runs):
    rows = messages_of_runs(spark, str(tmp_path / "out"), runs).collect()
    return sorted((r.file_name, r.line_pos, r.sequence, r.direction, r.body) for r in rows)


def test_file_renamed_twice_is_read_once(spark, tmp_path, rules):
    logs = tmp_path / "logs"
    logs.mkdir()
    put(logs, "door.log", "enter card 5\nleave card 5\n")
    run(spark, tmp_path, rules)
    for old, new in (("door.log", "door.1.log"), ("door.1.log", "door.2.log")):
        os.rename(logs / old, logs / new)
        paths = run(spark, tmp_path, rules)
    assert len(taken(spark, tmp_path, 3)) == 2
    assert [r.file_name for r in spark.read.parquet(paths["read_offsets"]).collect()] == ["door.2.log"]


@pytest.mark.parametrize("added", [1, 6])
def test_rotation_takes_each_line_once(spark, tmp_path, rules, added):
    """New files start under the old name with the same first line, shorter or longer than the old one."""
    logs, first = tmp_path / "logs", "enter card 0\n"
    logs.mkdir()
    text = [first + "".join(f"enter card {10 * k + n}\n" for n in range(1, 4)) for k in range(3)]
    put(logs, "door.log", text[0])
    put(logs, "door still.log", "enter card 99\n")  # never changes
    run(spark, tmp_path, rules)
    put(logs, "door.log", text[0] + "leave card 9\n", age=900)  # grows, then is renamed before the next run
    os.rename(logs / "door.log", logs / "door.1.log")
    second = first + "".join(f"leave card {50 + n}\n" for n in range(added))
    put(logs, "door.log", second, age=800)
    run(spark, tmp_path, rules)
    os.rename(logs / "door.1.log", logs / "door.2.log")
    os.rename(logs / "door.log", logs / "door.1.log")
    put(logs, "door.log", text[2], age=700)
    for _ in range(2):
        run(spark, tmp_path, rules)
    written = [line.split()[2] for t in (text[0] + "leave card 9\n", second, text[2]) for line in t.splitlines()] + ["99"]
    rows = taken(spark, tmp_path, 4)
    assert sorted(r[4] for r in rows) == sorted(written)
    assert sorted(r[2] for r in rows) == list(range(1, len(written) + 1))


def test_files_that_began_alike_are_told_apart(spark, tmp_path, rules):
    """Only the common first line of both was read, so each goes on after it once."""
    logs = tmp_path / "logs"
    logs.mkdir()
    for name in ("door a.log", "door b.log"):
        put(logs, name, "enter card 1\n")
    run(spark, tmp_path, rules)
    put(logs, "door c.log", "enter card 1\nenter card 2\n", age=10)
    os.rename(logs / "door a.log", logs / "door d.log")
    run(spark, tmp_path, rules)
    assert sorted(r[4] for r in taken(spark, tmp_path, 2)) == ["1", "1", "1", "2"]


def test_rewritten_file_is_read_again(spark, tmp_path, rules):
    logs = tmp_path / "logs"
    logs.mkdir()
    put(logs, "door.log", "enter card 1\nenter card 2\n")
    run(spark, tmp_path, rules)
    put(logs, "door.log", "enter card 3\nenter card 4\nenter card 5\n", age=10)
    run(spark, tmp_path, rules)
    assert [r[4] for r in taken(spark, tmp_path, 2)] == ["1", "3", "2", "4", "5"]


def test_grown_file_costs_only_its_new_part(spark, tmp_path, rules):
    """The middle of what was read is overwritten, which only a reader of the old part would notice."""
    logs = tmp_path / "logs"
    logs.mkdir()
    lines = [f"enter card {n}\n" for n in range(1000, 3000)]
    put(logs, "door.log", "".join(lines))
    run(spark, tmp_path, rules)
    lines[1000] = "enter card 7777\n"[1:].rjust(len(lines[1000]))
    os.rename(logs / "door.log", logs / "door.1.log")  # renamed as it was, so known by its size and time
    run(spark, tmp_path, rules)
    put(logs, "door.1.log", "".join(lines) + "leave card 5\n", age=10)
    run(spark, tmp_path, rules)
    rows = taken(spark, tmp_path, 3)
    assert len(rows) == 2001 and [r for r in rows if r[0] == "door.1.log"] == [("door.1.log", 2001, 2001, "SECOND", "5")]


def test_unfinished_run_is_repeated(spark, tmp_path, rules):
    logs = tmp_path / "logs"
    logs.mkdir()
    put(logs, "door.log", "enter card 5\n")
    paths = run(spark, tmp_path, rules)
    # as if the run had stopped before it wrote its progress
    os.rename(tmp_path / "out" / "read_offsets", tmp_path / "lost")
    assert run(spark, tmp_path, rules) == paths
    assert len(taken(spark, tmp_path, 1)) == 1


LINES = [("door.log", 1, "enter card 1 card 2"), ("door.log", 2, "leave card 3"), ("door.log", 2, "leave card 3"),
         ("door.log", 3, "card 4"), ("door.log", 4, None), ("door.log", 5, "enter"), ("other.log", 1, "enter card 1")]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_pos long, line string")


def test_direction_mix(lines, rules):
    assert [tuple(r) for r in direction_mix(lines, load_rules(rules)).collect()] == [("door", "door.log", 2, 1, 2)]


def test_preview_of_changed_rules(spark, lines, rules):
    changes = lambda old, new: sorted(tuple(r)[2:] for r in preview_rule_change(lines, old, new).collect())
    edited = rules_frame(spark, [RULE | {"regexp": r"card ([2-9])", "direction_second": "^card"}])
    assert changes(rules, rules) == []
    assert changes(rules, edited) == [
        (1, 0, "changed", "1", "2"), (1, 1, "removed", "2", None), (2, 0, "removed", "3", None), (3, 0, "added", None, "4")]
    broken = rules_frame(spark, [RULE | {"regexp": "("}])
    assert [c[2] for c in changes(rules, broken)] == ["removed"] * 3
    assert [c[2] for c in changes(broken, rules)] == ["added"] * 3
