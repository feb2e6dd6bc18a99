"""Spans that the field adds to the patterns. All texts, numbers and credentials are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from ledgerfold.llm import personal_data

#: Sentences unlike the examples on which the field is fitted, with the personal data in them.
SENTENCES = [
    ("If nobody answers, try 0161 496 0321 instead.", "phone", "0161 496 0321"),
    ("Reception (open till 5): 089/4140-2211", "phone", "089/4140-2211"),
    ("Joindre le gardien : 01 70 18 99 04, sauf dimanche", "phone", "01 70 18 99 04"),
    ("my cell's 212-555-0142 btw", "phone", "212-555-0142"),
    ("Booking desk (415) 555-0188 or by post", "phone", "(415) 555-0188"),
    ("They charged 4929 1234 5678 9013 twice", "card", "4929 1234 5678 9013"),
    ("Refund goes to 5105105105105101, she wrote", "card", "5105105105105101"),
    ("Card on file: 6011-1111-1111-1118 (old)", "card", "6011-1111-1111-1118"),
    ("login with password 5f4dcc3b5aa765d61d8327deb882cf99 please", "secret", "5f4dcc3b5aa765d61d8327deb882cf99"),
    ("api_key: 7c4a8d09ca3762af61e59520943dc26494f8941b", "secret", "7c4a8d09ca3762af61e59520943dc26494f8941b"),
]
HARMLESS = [
    "The 1984 edition sold 12,500 copies in 36 countries.", "Trains leave at 07:15, 09:45 and 18:30 on 2023-11-02.",
    "See ISBN 978-0-30-640615-7, pages 33-41.", "Scores were 21 19 and 15 21 after 47 minutes.", "Results: 14 250 3 77 1201 9 88 450 6 31",
    "Version 3.11.4 needs 512 MB and 2 cores.", "Item 40021 costs 19.99 or 3 for 50.", "meet us @ noon in hall 7",
]


@pytest.fixture(scope="module")
def field():
    return personal_data.fitted_field()


def test_phone_numbers_in_pairs_are_found(field):
    for number in ("06 12 34 56 78", "01 98 76 54 32"):
        text = f"Appelez le {number} demain"
        assert [text[a:b] for a, b in personal_data.all_spans(text, field)[1]["phone"]] == [number]
    assert not any(personal_data.all_spans("Between 10 20 and 30 of them came.", field)[1].values())


def test_recall_and_precision_on_other_texts(field):
    found = [want in [text[a:b] for a, b in personal_data.all_spans(text, field)[1][kind]] for text, kind, want in SENTENCES]
    wrong = [text for text in HARMLESS if any(personal_data.all_spans(text, field)[1].values())]
    assert sum(found) >= 0.8 * len(found) and len(wrong) <= 1


def test_best_segmentation_matches_all_segmentations(field):
    r = random.Random(5)

    def cuts(i: int, n: int):
        if i == n:
            yield []
        for j in range(i + 1, min(n, i + personal_data.MAX_SPAN) + 1):
            yield from ([(i, j), *rest] for rest in cuts(j, n))

    for _ in range(60):
        text = " ".join(r.choice(["4111", "1111", "0171", "555", "12", "a@b.org", "+49", "(212)", "7c4a8d09ca3762af"]) for _ in range(r.randint(1, 7)))
        tokens = [m.span() for m in re.finditer(r"\S+", text)]
        scores = {cut: max((s, k) for k, s in by_kind.items()) for cut, (_, by_kind) in field._scores(text, tokens).items()}
        best = max(sum(scores[cut][0] for cut in way) for way in cuts(0, len(tokens)))
        got = {(a, b): kind for a, b, kind in field.decode(text, 0, len(text))}
        inside = {k for k, (a, b) in enumerate(tokens) if any(x <= a and b <= y for x, y in got)}
        total = sum(field._scores(text, tokens)[k, k + 1][1][""] for k in range(len(tokens)) if k not in inside)
        for (a, b), kind in got.items():
            i, j = [s for s, _ in tokens].index(a), [e for _, e in tokens].index(b) + 1
            total += field._scores(text, tokens)[i, j][1][kind]
        assert total == pytest.approx(best), text


def test_tables_of_numbers_are_no_cards(field):
    r = random.Random(2)
    text = " ".join(str(r.randint(0, 99_999)) for _ in range(40_000))
    assert sum(map(len, personal_data.all_spans(text, field)[1].values())) < 20
