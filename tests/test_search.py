"""Tests for path search. The misspellings are synthetic test data."""

import math
import random
import re
import string

import pytest

from seqledger import WarehouseError
from seqledger.jobs.object_reports import FUZZY_QUERIES, object_path_similarity_search
from seqledger.search.index import PathIndex
from seqledger.search.similarity import PathVectors
from seqledger.storage.schema import Schema
from tests.site import rows

PATHS = [
    "oak/tumor/L0000001.bam",
    "oak/tumor/L0000001.bam.bai",
    "oak/normal/L0000002.bam",
    "elm/alignment/Report.HTML",
    "elm/alignment/report.html",
    "K/é",
]


def build_path_index(spark, folder, paths) -> PathIndex:
    addresses = Schema("bucket, object_key").frame(
        spark, [("main", path) for path in paths]
    )
    return PathIndex.build(addresses, str(folder))


def terms(text: str) -> set[str]:
    return {word.lower() for word in re.findall("[A-Za-z0-9]+", text)}


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory) -> PathVectors:
    return PathVectors.learn(
        build_path_index(spark, tmp_path_factory.mktemp("index"), PATHS + PATHS[:1])
    )


def test_search_ranks_by_idf_and_breaks_ties_by_shortest_path(vectors):
    hits = vectors.index.search(["TUMOR, bam!", "k", "", "it's ${nothing}"], limit=3)
    assert rows(hits, "hit_rank", "object_key", "matched_terms", "score") == [
        (1, PATHS[0], 2, pytest.approx(math.log(6 / 2) + math.log(6 / 3))),
        (2, PATHS[1], 2, pytest.approx(math.log(6 / 2) + math.log(6 / 3))),
        (3, PATHS[2], 1, pytest.approx(math.log(6 / 3))),
    ]


def test_queries_without_terms_return_no_hits(vectors):
    assert vectors.index.search(["..."]).isEmpty()
    assert vectors.search([]).isEmpty()


def test_rebuilding_index_in_place_raises(spark, vectors):
    with pytest.raises(WarehouseError, match="already holds an index"):
        build_path_index(spark, vectors.index.folder, PATHS)


def test_exact_terms_are_scored_by_idf_cosine_similarity(vectors):
    def build_idf_vector(text: str) -> dict[str, float]:
        doc_freqs = {
            term: sum(term in terms(path) for path in PATHS) for term in terms(text)
        }
        idf = {
            term: math.log(1 + len(PATHS) / count) for term, count in doc_freqs.items()
        }
        return {term: value / math.hypot(*idf.values()) for term, value in idf.items()}

    query_vector = build_idf_vector("tumor oak")

    def score(path: str) -> float:
        cosine = sum(
            w * query_vector.get(term, 0) for term, w in build_idf_vector(path).items()
        )
        return cosine * len(query_vector.keys() & terms(path)) / len(query_vector)

    scores = dict(rows(vectors.search(["tumor oak"]), "object_key", "score"))
    assert scores == pytest.approx({path: score(path) for path in PATHS[:3]})


def test_fuzzy_search_matches_spelling_variants_and_word_forms(vectors):
    top_hits = vectors.search(["tumour bams", "nromal", "align reports"], limit=1)
    assert dict(rows(top_hits, "search_text", "object_key")) == {
        "tumour bams": PATHS[0],
        "nromal": PATHS[2],
        "align reports": PATHS[3],
    }


def test_fuzzy_search_finds_most_paths_from_three_misspelt_terms(spark, tmp_path):
    rng = random.Random(0)
    letters = string.ascii_lowercase
    words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(80)]
    paths = ["/".join(rng.sample(words, 4)) for _ in range(400)]

    def add_typo(word: str) -> str:
        pos = rng.randrange(len(word) - 1)
        edits = [
            word[pos + 1],
            rng.choice(letters) + word[pos + 1],
            word[pos + 1] + word[pos],
        ]
        return word[:pos] + rng.choice(edits) + word[pos + 2 :]

    expected = {
        " ".join(map(add_typo, path.split("/")[:3])): path for path in paths[:40]
    }
    hits = PathVectors.learn(build_path_index(spark, tmp_path, paths)).search(
        list(expected), limit=1
    )
    n_correct = sum(
        expected[query] == path
        for query, path in rows(hits, "search_text", "object_key")
    )
    assert n_correct >= 36


def test_predefined_fuzzy_queries_match_intended_terms(spark, data_dir):
    hits = object_path_similarity_search(spark, str(data_dir / "sf0.01"))
    top_hits = dict(rows(hits.where("hit_rank = 1"), "search_text", "object_key"))
    expected_terms = [
        "tumor normal bam",
        "annotated vcf",
        "undetermined fastq",
        "validation reports",
        "birch cohort run summary",
    ]
    for query, expected in zip(FUZZY_QUERIES, expected_terms, strict=True):
        assert terms(expected) <= terms(top_hits[query])
