"""Tests for text normalization, term matching and lexicon learning. The insults and obfuscations are synthetic."""

import random
import zlib

import pytest

from staymix.llm.folding import TextNormalizer
from staymix.llm.toxicity import Lexicon, learn_lexicon, toxicity_scores
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


@pytest.mark.parametrize(
    ("plain", "disguises"),
    [
        (
            "idiot",
            [
                "IDIOT",
                "1d10t",
                "id!ot",
                "ídïöt",
                "іdіоt",
                "ｉｄｉｏｔ",
                "id​iot",
                "idiot!!",
                "@idiot",
            ],
        ),
        ("loser", ["l0$3r", "1o5er", "LΟSER", "loser$$$"]),
        ("bastard", ["b@st4rd"]),
    ],
)
def test_obfuscated_and_plain_words_normalize_identically(plain, disguises):
    assert {TextNormalizer().fold(word).strip() for word in disguises} == {
        TextNormalizer().fold(plain)
    }


def test_lexicon_normalizes_by_text_length_matches_whole_words_and_skips_exceptions(
    spark,
):
    lexicon = Lexicon(
        {"jerk": 1.0, "go away": 0.5, "twit*": 0.25, "twit": 0.75},
        ["jerk chicken", "twitter"],
        0.01,
    )
    expected_weights = {
        "J3RK, jerk!": 2.0,
        "jerky and perjerk": 0.0,
        "jerk chicken for the jerk": 1.0,
        "you jerk. Chicken": 1.0,
        "go away twit": 1.25,
        "twits on twitter": 0.25,
        generate_text(1, 5000) + " jerk": 1.0,
        "": 0.0,
    }
    scores_df = make_df(spark, "documents", list(enumerate(expected_weights))).select(
        "doc_id", lexicon.score()
    )
    densities = [
        weight / (len(text.split()) + 50) for text, weight in expected_weights.items()
    ]
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        [density / (density + 0.01) for density in densities]
    )


def test_learned_words_and_stems_detect_obfuscated_held_out_texts(spark, tmp_path):
    rng = random.Random(0)
    is_toxic = {doc_id: doc_id % 7 == 0 for doc_id in range(100, 700)}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in is_toxic
    }

    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id).split()
        for insult in [
            "zwoggle",
            f"quarz{doc_id}x",
            "zwoggle",
            f"quarz{doc_id}y",
        ] * is_toxic[doc_id]:
            words.insert(
                rng.randrange(len(words)),
                insult.replace("o", "0").upper() if is_held_out[doc_id] else insult,
            )
        return " ".join(words)

    labels = [
        (doc_id, None, int(is_toxic[doc_id] != is_held_out[doc_id]))
        for doc_id in is_toxic
    ] + [(None, None, 1), (6, None, None)]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *((doc_id, make_text(doc_id)) for doc_id in is_toxic),
            *make_edge_case_documents(),
        ],
        labels=labels,
    )
    scored_rows = collect_sorted_rows(toxicity_scores(spark, data_dir))
    assert len(scored_rows) == len(is_toxic) + len(make_edge_case_documents())
    assert all(
        0 <= score < 1 and predicted == is_toxic.get(doc_id, False)
        for doc_id, _, score, predicted in scored_rows
    )
    assert {
        doc_id: held_out for doc_id, held_out, _, _ in scored_rows if doc_id in is_toxic
    } == is_held_out


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    texts = [
        (doc_id, "unusual harmless phrasing" if doc_id < 50 else generate_text(doc_id))
        for doc_id in range(200)
    ]
    labels_df = make_df(
        spark, "labels", [(doc_id, None, int(doc_id < 50)) for doc_id in range(200)]
    )
    assert (
        learn_lexicon(make_df(spark, "documents", texts), labels_df).terms
        == Lexicon().terms
    )


def test_unlabelled_corpus_uses_default_lexicon_and_empty_corpus_returns_no_rows(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "you 1d10t"), (2, "soap scum"), (3, None)]
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, data_dir), "doc_id", "predicted"
    ) == [(1, 1), (2, 0), (3, 0)]
    assert (
        collect_sorted_rows(toxicity_scores(spark, write_corpus(tmp_path / "empty")))
        == []
    )
