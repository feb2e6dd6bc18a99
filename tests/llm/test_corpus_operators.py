"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses and credentials here are made up for the test.
"""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerfold.llm import (decontaminate, language_id, line_templates, main_text, personal_data, quality_rules, sentence_pieces, simhash,
                            token_counts, url_filter)
from ledgerfold.llm.components import connected_components

R = random.Random(3)
WORDS = ["".join(R.choice("abdefgilmnorstu") for _ in range(R.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(R.choice(WORDS) for _ in range(n))


LONG = prose(30_000)
PLAIN = prose(120)
ODD = [None, "", "   \n\t ", "one", "Ünï çødé 😀 ﬁ", "a" * 3000, LONG, "\r\n\n", "1 2 3 2024-01-01", "x<|endoftext|>y  z"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, two exact copies, a near copy, a repeated row and columns with clashing names."""
    texts = [*ODD, PLAIN, PLAIN, PLAIN + " more"] + [prose(100) for _ in range(12)]
    rows = [(i, t, "en", "s", None, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, h1 string, words string, n_words string")


def no_rows(df):
    return df.where("false")


def test_quality_statistics_match_brute_force(docs, spark):
    extra = [(100, "a b c a b c a b c d", None), (101, "x\nx\n \n \nx y\nx", None), (102, "# a$b |c|\x0bd", None)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string, h string").drop("h"))
    got = quality_rules.judge(texts, F.lit([0] * 10)).collect()
    assert len(got) == texts.count()
    for r in got:
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        seen, runs = set(), {}
        for i in range(len(words) - 2):
            runs.setdefault(tuple(words[i:i + 3]), []).append(i)
        for starts in runs.values():
            if len(starts) > 1:
                seen |= {i + k for i in starts for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(seen))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id


def test_quality_rules_reject_text_unlike_the_trusted(docs, spark):
    junk = spark.createDataFrame([(1000 + i, " ".join(f"{R.choice(WORDS)}### zz{i % 7}" for _ in range(60))) for i in range(30)], "doc_id long, text string")
    good = spark.createDataFrame([(2000 + i, prose(400)) for i in range(60)], "doc_id long, text string")
    labels = good.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = {r.doc_id for r in quality_rules.keep_good(junk.union(good), labels).collect()}
    assert kept == {r.doc_id for r in good.collect()}
    assert quality_rules.keep_good(docs, no_rows(labels)).columns == docs.columns
    assert quality_rules.apply_quality_rules(no_rows(docs), labels).count() == 0


def test_decontamination_matches_brute_force(docs, spark):
    long_words = LONG.split()
    items = [("a", " ".join(long_words[50:75])), ("b", "X " + PLAIN[:80].upper()), ("c", "one"), ("d", None), ("e", "?!"), (None, PLAIN), ("c", "one"), ("f", prose(12))]
    bench = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))

    got = {r.doc_id: r for r in decontaminate.contamination(docs, bench).collect()}
    for row in docs.collect():
        own, hit, ids = words(row.text), set(), set()
        places = {}
        for n in (1, 10):
            for i in range(len(own) - n + 1):
                places.setdefault(tuple(own[i:i + n]), []).append(i)
        for item, text in items:
            w = words(text)
            for k in range(max(1, len(w) - 9)) if w else ():
                window = tuple(w[k:k + 10])
                for i in places.get(window, ()):
                    hit |= set(range(i, i + len(window)))
                    ids |= {item} - {None}
        r = got[row.doc_id]
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == (len(own), len(hit), sorted(ids), bool(hit)), row.doc_id
    assert decontaminate.without_contamination(docs, no_rows(bench)).count() == docs.count()
    assert decontaminate.contamination(no_rows(docs), bench).count() == 0


def test_proximity_finds_rare_terms_in_any_order(spark):
    bench = spark.createDataFrame([("q", "alpha beta gamma")], "item_id string, text string")
    rows = spark.createDataFrame([(1, "gamma x beta y alpha"), (2, "gamma " + "x " * 30 + "beta alpha")], "doc_id long, text string")
    assert {r.doc_id: r.near_ids for r in decontaminate.contamination(rows, bench).collect()} == {1: ["q"], 2: []}


def test_proximity_matches_brute_force(spark):
    r = random.Random(11)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(60)]

    def text(n: int) -> str:
        return " ".join(r.choice(common if r.random() < 0.8 else rare) for _ in range(n))

    items = [text(n) for n in (1, 2, 5, 12, 30, 30)] + ["nowhere " + text(12), "nowhere"]
    texts = [text(80) for _ in range(25)] + [f"{text(20)} {item} {text(20)}" for item in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts[:-2])), "doc_id long, text string")
    counts = {}
    for word in " ".join(texts[:-2]).split():
        counts[word] = counts.get(word, 0) + 1
    rows = {row.doc_id: row for row in decontaminate.contamination(docs, bench).collect()}
    for doc_id, row in rows.items():
        words, near = texts[doc_id].split(), set()
        for item_id, item in enumerate(items):
            for start in range(max(1, len(item.split()) - 9)):
                window = item.split()[start:start + 10]
                group = set(sorted({w for w in window if w in counts}, key=lambda w: (counts[w], window.index(w)))[:3])
                if len(group) == min(3, len(set(window))) and any(group <= set(words[i:i + 20]) for i in range(len(words))):
                    near.add(str(item_id))
        assert set(row.item_ids) <= set(row.near_ids), doc_id
        assert set(row.near_ids) == near, doc_id


def test_near_duplicates_match_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = dict.fromkeys(texts)
    for start in sorted(texts):
        todo = [start] if group[start] is None else []
        while todo:
            i = todo.pop()
            if group[i] is None:
                group[i] = start
                todo += [j for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == group
    assert {r.doc_id for r in simhash.keep_one_per_group(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(no_rows(docs)).count() == 0


def test_close_pairs_lose_no_link(spark):
    base = [R.getrandbits(63) for _ in range(20)]
    values = sorted({b ^ sum(1 << k for k in R.sample(range(63), n)) for b in base for n in (0, 1, 2, 3, 4) for _ in range(4)})
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    got = [tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fp long")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(101)} | {200: 200, 300: 200}


def test_recurring_lines_go_and_first_copies_stay(spark):
    own = [prose(30) for _ in range(6)]
    notice = "This was posted by {} on our own site, all rights kept by the owners of this place"
    texts = [f"{own[i]}\n{notice.format(name)}\nok" for i, name in enumerate(["Ann", "Bob", "Cid", "Dee"])] + [own[4], own[4], None, ""]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(rows).collect()}
    assert got[0].text == texts[0] and [got[i].text for i in (1, 2, 3)] == [f"{own[i]}\nok" for i in (1, 2, 3)]
    assert (got[4].text, got[5].text, got[6].text, got[7].text) == (own[4], "", None, "")
    assert {r.doc_id for r in line_templates.without_recurring_lines(rows).collect()} == {0, 1, 2, 3, 4, 6, 7}
    assert line_templates.drop_recurring_lines(no_rows(rows)).count() == 0


def test_pieces_equal_the_library_and_decode_exactly(docs):
    path = sentence_pieces.piece_model()
    library = SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode_documents(docs, path).withColumn("back", sentence_pieces.decoded(F.col("piece_ids"), path))
    for r in encoded.collect():
        assert list(r.piece_ids) == library.encode(r.text or "") and r.back == (r.text or ""), r.doc_id


def test_word_cache_forgets_only_unused_words():
    encoded = []
    cache = sentence_pieces.WordCache(lambda word: encoded.append(word) or word.encode())
    for word in ["often", "a", "often", "b", "often", "c", "often"]:
        assert cache[word] == word.encode()
        cache.trim(1)
    assert encoded == ["often", "a", "b", "c"]


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        n = len(library.encode(r.text or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(no_rows(docs), path).count() == 0


def test_token_counts_with_letters_newer_than_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [f"{left}{chr(c)}{right}" for c in (0x558, 0x58b, 0x88f, 0xc5c, 0x11de0, 0x378, 0xe9) for left in ("the", "!", " ", "12") for right in ("end", "?!", " ")]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}


def test_url_rules_and_terms(spark):
    urls = {"https://News.Example.NET/en/x?q": ("news.example.net", "/en/x", "example.net/en/", "allow"), "http://a.net/": ("a.net", "/", "net/", "block"),
            "http://a.net": ("a.net", "", None, "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://x.com/casino#a": ("x.com", "/casino", None, "block"), "http://essex-win.com/": ("essex-win.com", "/", None, "allow"),
            "http://cheap-pills.com/a": ("cheap-pills.com", "/a", None, "block"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == list(urls.values())
    assert url_filter.judge_urls(no_rows(pages)).count() == 0


def test_url_terms_stand_anywhere_in_the_address(spark):
    """Addresses made up for the test: harmless ones, unwanted ones, and random ones against a plain search."""
    harmless = ["https://nationalparks.org/farm/track", "https://x.com/free", "https://essex.ac.uk/adult-education/courses", "https://hotels.org/cheap",
                "https://scunthorpe.gov.uk/news?id=4", "https://museum.org/exhibits/nude-in-art", "https://tracks.org/betty?q=slots%2", "%%%"]
    unwanted = ["https://a.org/go?to=%63asino", "https://a.org/a%20casino", "b.org/porn", "https://best-poker-bonus.org/", "https://a.org/#free-webcam",
                "https://payday.org/loans", "https://a.org/?x=PILLS&y=Pharmacy"]
    pages = spark.createDataFrame(list(enumerate(harmless + unwanted)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages.union(pages)).collect()}
    assert [got[i] for i in range(len(got))] == ["allow"] * len(harmless) + ["block"] * len(unwanted)
    words, terms = ["free", "frees", "sex", "sexy", "casino", "é", "x", "1"], url_filter.automaton()
    for _ in range(2000):
        text = "".join(R.choice(words) + R.choice(["", "-", "/", "."]) for _ in range(6))
        hits = [sum(bool(re.search(rf"(?<![^\W_]){t}(?![^\W_])", text)) for t in some if t in text) for some in (url_filter.STRICT_TERMS, url_filter.SOFT_TERMS)]
        assert url_filter.count_terms(text, terms) == tuple(hits)


def test_main_text_leaves_menus_adverts_and_comments():
    article = "<h1>A title</h1><p>Long enough, with <a href=x>a link</a>.<br>And &amp; more\n text.<p>Second one, short.<ul><li>point</ul>"
    page = (f"<head><title>T</title></head><body class='has-sidebar'><nav><a>Home</a></nav><div class=ad>Buy, buy, buy this thing now!</div>{{}}"
            "<script>var x='</p>'</script><div id=comments><p>I think, really, that this is a very good text. Thanks, all!</p></div><footer>(c)</footer>")
    want = "A title\nLong enough, with a link. And & more text.\nSecond one, short.\npoint"
    assert main_text.main_text(page.format(f"<article>{article}</article>")) == want
    assert main_text.main_text(page.format(f"<div class=c>{article}</div>")) == want
    assert main_text.main_text("<p>Cut off in a link.</p><p>Here <a href=") == "Cut off in a link.\nHere"
    assert main_text.main_text("<div>x " * 5_000).count("x") == 5_000 and main_text.main_text("<a " * 50_000) == ""
    assert main_text.main_text("<div class=ad>" + "<div>x" * 2_000) == ""
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == main_text.main_text("") == ""


def test_personal_data_patterns_and_added_spans():
    field = personal_data.fitted_field()
    text = 'ann.b@mail.example.org at 10.0.0.255, 1.2.3.999; 4111 1111 1111 1111 or 4111111111111112, +1 (212) 555-0199. token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    base, every = personal_data.all_spans(text, field)
    cut = {kind: [text[a:b] for a, b in spans] for kind, spans in every.items()}
    assert [text[a:b] for a, b in base["card"]] == ["4111 1111 1111 1111"] and len(base["ip"]) == 1
    assert cut["email"] == ["ann.b@mail.example.org"] and cut["phone"] == ["+1 (212) 555-0199"]
    assert "4111111111111112" in cut["card"] and cut["secret"] == ["04dbebab91ab85687d33eeaaf9ac699e1188f962"]
    assert not any(personal_data.all_spans("In 2021-03-04 version 4.0 cost 1,200 for 25 people.", field)[1].values())
    assert not any(personal_data.all_spans("a" * 500_000, field)[1].values())  # time grows with the length, not its square
    assert personal_data.base_spans("0" * 5_000 + "1.2.3.4")["ip"] == [(0, 5_007)]
    for _ in range(3000):  # emails are found from the at sign, others with a look behind: same spans as the plain pattern
        s = "".join(R.choice("a1.-@_ +") for _ in range(30))
        assert personal_data.emails(s) == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", s)]


def test_languages_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, "12 34 !"), (-3, ""), (-4, "½ ² ①")], "doc_id long, text string")
    found = language_id.identify_languages(docs.unionByName(odd, allowMissingColumns=True))
    assert {(r.lang_pred, r.score) for r in found.where("doc_id < 0").collect()} == {("und", 0.0)}
    held = found.where("held_out AND doc_id >= 0").join(docs.select("doc_id", "lang"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert {r.lang_pred for r in language_id.identify_languages(docs.where("lang IS NULL").union(docs.limit(3).withColumn("lang", F.lit(None)))).collect()} == {"und"}
