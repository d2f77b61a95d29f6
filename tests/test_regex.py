from tidelog.functions.regex import group_info, is_context_free, whole_match, with_participation
from tidelog.functions.templates import Ref, parse_template


def test_counts_plain_and_named_groups():
    info = group_info(r"(?<metric>\S+),\s+(?<amount>\d+)")
    assert info.count == 2
    assert info.names == {"metric": 1, "amount": 2}


def test_skips_non_capturing_constructs():
    assert group_info(r"(?:recv|sent) order (id=\d+) (qty=\d+) note=\"(.*)\"").count == 3
    assert group_info(r"(?<=\x0152=)\d{8}").count == 0
    assert group_info(r"[(]\(x\)\Q(y)\E(z)").count == 1
    assert group_info(r"[a-z&&[^(]](q)").count == 1
    assert group_info(r"(?i)(a)(?=b)(?!c)(?<!d)").count == 1


def test_open_quote_is_closed_in_whole_match():
    assert group_info(r"a\Q(b").open_quote
    assert whole_match(r"a\Q(b").endswith(r"\E)\z")


def test_context_free_detection():
    assert is_context_free(r"(\w+)=(\w+)")
    assert is_context_free(r"[$^](a)")
    assert not is_context_free(r"^\S+ \S+")
    assert not is_context_free(r"(?<=ts=)\S+")
    assert not is_context_free(r"\bword")


def test_participation_probe_groups_follow_pattern_groups():
    probe, slots = with_participation(r"(a)(b)?", [1, 2])
    assert slots == {1: (3, 4), 2: (5, 6)}
    assert probe.startswith("(?:(a)(b)?)")


def test_template_parts():
    assert parse_template("const ${0}") == ["const ", Ref("0")]
    assert parse_template("$${1} and ${x:-d}") == ["${1} and ", Ref("x", "d")]
    assert parse_template("gauge") == ["gauge"]


def test_literal_prefix_is_a_necessary_condition():
    from tidelog.functions.regex import literal_prefix

    assert literal_prefix(r"audit-.*\.log") == "audit-"
    assert literal_prefix(r"gw-fix-.*\.log\.\d+") == "gw-fix-"
    assert literal_prefix(r"metrics-.*\.csvlog") == "metrics-"
    assert literal_prefix(r"ab?c") == "a"
    assert literal_prefix(r"a|b") == ""
    assert literal_prefix(r"(?i)abc") == ""
    assert literal_prefix(r"\d+x") == ""
    assert literal_prefix(r"x\.y") == "x.y"


def test_run_start_hint_applies_only_to_a_leading_run():
    from tidelog.functions.regex import run_start_hint

    assert run_start_hint(r"(\w+)=(\w+)") == r"(?:\G|(?<!\w))(\w+)=(\w+)"
    assert run_start_hint(r"(?<m>\S+),\s+(\d+)") == r"(?:\G|(?<!\S))(?<m>\S+),\s+(\d+)"
    assert run_start_hint(r"[a-f]+?x") == r"(?:\G|(?<![a-f]))[a-f]+?x"
    for unchanged in [r"(\w+)=\1", r"(\w+)|x", r"\w*=", r"fix (\w+)", r"\G\w+", r"(?i)\w+", r"(\w)+", r"[a-z&&[^b]]+"]:
        assert run_start_hint(unchanged) == unchanged
