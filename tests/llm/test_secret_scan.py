"""Tests for secret scanning, checked against plain regex search. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqledger.llm import jobs, trigram_index, workspace
from seqledger.llm.corpus import select_texts
from seqledger.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    index_documents,
    redact_secrets,
)
from seqledger.llm.trigram_query import AND, MATCH_ALL, OR, combine, build_trigram_query
from tests.llm.corpora import (
    get_texts_by_id,
    frame,
    collect_by_doc_id,
    make_rows_with_edge_cases,
    write,
)
from tests.site import sha

SECRET_SAMPLES = {
    "assign": "Api_Key' : 'not.a-real_key",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nbm90IGEga2V5\n-",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0" * 12,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "ftp://nobody:made-up@example.com",
}
TEXT_FRAGMENTS = (
    *SECRET_SAMPLES.values(),
    *"token TOKEN passwd secret apikey = : ' \" abc abcdef012345 AKIA 0123ABCD".split(),
    *(" ", " ", "\n", "é", "😀", "İ", "K"),
)


def reference_spans(text: str, rules=RULES) -> list[tuple]:
    matches = sorted(
        (match.start(rule.group), rule_index, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def collect_spans(df) -> dict[int, list[tuple]]:
    return {
        doc_id: list(map(tuple, spans))
        for doc_id, (spans,) in collect_by_doc_id(df, "spans").items()
    }


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return {AND: all, OR: any}[query.operator](
        holds(subquery, text) for subquery in query.parts
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(400)
    ]
    return make_rows_with_edge_cases(
        [*texts, *SECRET_SAMPLES.values(), "é token=abcdefg " * 3000]
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_scan_matches_reference_regex_search(spark, rows, monkeypatch, broadcast_rows):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = {
        doc_id: reference_spans(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    assert collect_spans(find_secrets(frame(spark, rows))) == expected
    assert {
        kind for spans in expected.values() for kind, _, _ in spans
    } == SECRET_SAMPLES.keys()


def test_stored_index_supports_new_rules(spark, rows, tmp_path):
    docs_df = frame(spark, rows)
    rules = [SecretRule("new", r"(?i)abc(def|é)\d*"), SecretRule("any", r"\d\d+")]
    index_documents(docs_df).write.parquet(str(tmp_path / "index"))
    result_df = find_secrets(
        docs_df, rules, spark.read.parquet(str(tmp_path / "index"))
    )
    assert collect_spans(result_df) == {
        doc_id: reference_spans(text, rules)
        for doc_id, text in get_texts_by_id(rows).items()
    }


def test_only_candidates_are_verified_unless_a_rule_has_no_trigram(spark):
    docs_df = frame(spark, [(1, f"{SECRET_SAMPLES['access']} {SECRET_SAMPLES['hex']}")])
    mismatched_index_df = index_documents(frame(spark, [(1, "nothing")]))
    assert collect_spans(find_secrets(docs_df, index=mismatched_index_df)) == {
        1: [("hex", 21, 53)]
    }


def test_postings_are_intersected_within_blocks(spark):
    docs_df = frame(
        spark, [(0, "abc"), (1, "BCD abc"), (2, "xyz"), (-1, "abcd"), (200, "bcd")]
    )
    queries = [build_trigram_query("abcd"), build_trigram_query("xyz|abcd")]
    candidates_df = trigram_index.find_candidate_blocks(
        trigram_index.postings(select_texts(docs_df)), queries
    )
    assert sorted(map(tuple, candidates_df.collect())) == [
        (-1, [-(2**63)] * 2),
        (0, [0b010, 0b110]),
    ]


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == combine(AND, ["aki", "kia"])
    assert build_trigram_query("(?i)a[bc]d.*xyz") == combine(
        AND, [combine(OR, ["abd", "acd"]), "xyz"]
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "abc|d",
        "(abc)*",
        r"abc\p{L}",
        "[a[bc]]def",
        "[a-z&&[^b]]xyz",
        "(?iu:sec)",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\d", "é"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {4} {1,3} +?".split())
        ),
    ),
    max_leaves=10,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(REGEX_STRATEGY)
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB1é"))
    assert holds(build_trigram_query(pattern), text)


def test_redaction_masks_exactly_the_matched_spans(spark, rows):
    def reference_redact(text: str) -> tuple:
        chars = list(text)
        for _, start, end in reference_spans(text):
            chars[start:end] = "\x01" * (end - start)
        return re.subn("\x01+", "[SECRET]", "".join(chars))

    actual = collect_by_doc_id(redact_secrets(frame(spark, rows)), "text", "n_masked")
    assert actual == {
        doc_id: reference_redact(text) for doc_id, text in get_texts_by_id(rows).items()
    }


def test_job_counts_and_lists_spans_without_python_udfs(spark, tmp_path, capsys):
    texts = [
        f'😀 token = "{SECRET_SAMPLES["hex"]}" {SECRET_SAMPLES["slack"]}',
        "token=token: too-late",
        None,
    ]
    write(tmp_path / "documents.parquet", enumerate(texts))
    result_df = jobs.find_secret_spans(spark, str(tmp_path))
    base_spans = "assign:2:43,hex:11:43"
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        0: (1, 0, 1, sha(base_spans), f"{base_spans},slack:45:62"),
        1: (0, 0, 0, sha(""), ""),
        2: (0, 0, 0, sha(""), ""),
    }
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_assignment_span_starts_at_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        "password = abcde é PASSWD:abcdef",
        f"{'0' * 23}apikey='{SECRET_SAMPLES['access']}'",
    ]
    write(tmp_path / "documents.parquet", enumerate(texts))
    result_df = jobs.find_secret_spans(spark, str(tmp_path))
    base_spans = "hex:0:24,assign:23:51,access:31:51"
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        0: (1, 0, 0, sha("assign:19:32"), "assign:19:32"),
        1: (1, 1, 1, sha(base_spans), base_spans),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(frame(spark, [])).collect() == []
    assert redact_secrets(frame(spark, [])).collect() == []
