"""Corpus operators against plain Python versions of what they promise, on small tables built here.

All texts are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import mixing, shards
from emporium.llm.benchmarks import find_items
from emporium.llm.components import components
from emporium.llm.html import extract_text, main_text
from emporium.llm.jaccard import near_duplicates
from emporium.llm.language import detect_language
from emporium.llm.quality import isotonic, score_quality
from emporium.llm.rules import judge
from emporium.llm.substrings import remove_repeats, repeat_digest
from emporium.llm.urls import filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
#: Columns that carry the names of operators' own columns.
CLASHING = ["row", "size", "copy", "copies", "target", "key", "words", "score", "shard", "slot", "draw", "node", "host", "leak", "own"]


def _sentence(chance, n, words=400):
    return " ".join(f"w{chance.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with exact and near copies, shared passages, odd spaces, nulls, ties and one long text."""
    chance = random.Random(5)
    texts = [_sentence(chance, chance.randrange(1, 120)) for _ in range(60)]
    base, passage = _sentence(chance, 80), _sentence(chance, 45)
    for i in range(12):
        words = base.split()
        words[chance.randrange(80)] = f"new{i}"
        texts.append(" ".join(words))
    texts += [base, base, base.upper(), passage, f"{texts[0]} {passage} {texts[1]}", f"{passage}\n{passage}"]
    texts += [None, "", " \t\n", "one", "One", "a b c d", "é\u00a0ü x\x1cy", _sentence(chance, 30_000), "same " * 70]
    return [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).withColumns({c: F.lit("x") for c in CLASHING})


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def shingles(text, k=5):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(rows, docs, no_docs):
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_repeats_equal_a_scan_in_order(rows, docs, no_docs):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert sum(n for _, n, _ in expected.values()) > 100
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(docs).collect()} == expected
    assert {r[0]: r[3] for r in repeat_digest(docs).collect()} == {i: hashlib.sha256(x[2].encode()).hexdigest() for i, x in expected.items()}
    assert remove_repeats(no_docs).count() == 0


def test_items_are_found_inside_long_texts(spark, rows, docs, no_docs):
    long = next(r for r in rows if r[1] and len(r[1]) > 50_000)
    words = long[1].split()
    items = [(1, " ".join(words[20_000:20_040]).upper()), (2, " ".join(words[50:60] + ["other"] * 3)), (3, None), (4, ""), (5, "one"), (6, "never seen in any of the texts")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = {(r[0], i) for r in rows for i, t in items if (s := shingles(t)) and 100 * len(s & shingles(r[1])) >= 75 * len(s)}
    assert (long[0], 1) in expected
    assert {(r[0], r[1]) for r in find_items(docs, table).collect()} == expected
    assert find_items(no_docs, table).count() == find_items(docs, table.limit(0)).count() == 0


def test_rules_count_as_stated(rows, docs, no_docs):
    found = {r["doc_id"]: r for r in judge(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        places = {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at:at + 3]), []).append(at)
        repeated = {at + k for x in places.values() if len(x) > 1 for at in x for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed), i
        assert not (failed and row.kept)
    assert judge(no_docs).count() == 0


def test_texts_of_common_lines_are_rejected_and_others_kept(spark):
    chance = random.Random(2)
    notice = _sentence(chance, 60)
    texts = [(i, f"{notice}\npage {i}" if i % 2 else _sentence(chance, 80, 5000), "site") for i in range(100)]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i % 2 == 0 for i in range(100)}


@pytest.mark.parametrize(("texts", "with_notice"), [(50, 11), (6000, 25)])
def test_common_lines_are_found_in_small_and_large_hosts(spark, texts, with_notice):
    chance = random.Random(8)
    notice = _sentence(chance, 60)
    rows = [(i, f"{notice}\npage {i}" if i < with_notice else f"{_sentence(chance, 60, 5000)}\npair {i // 2}", "site") for i in range(texts)]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("n_words_left < n_words")
    assert {tuple(r) for r in found.select("doc_id", "n_words_left", "kept").collect()} == {(i, 2, False) for i in range(with_notice)}


def test_language_of_held_out_texts(spark, docs, no_docs):
    words = {"en": "the of and house with which were", "de": "der und das nicht haus schön werden", "fr": "les des une maison où être avec"}
    chance = random.Random(3)
    made = [(i, " ".join(chance.choices(words[lang].split(), k=chance.randrange(5, 60))), lang) for i, lang in enumerate(list(words) * 60)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = detect_language(table.where("doc_id >= 90").drop("lang"), table.where("doc_id < 90")).collect()
    assert sum(r.lang_pred == made[r.doc_id][2] for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in detect_language(docs, table).collect()}
    assert all((odd[r["doc_id"]] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in docs.select("doc_id", "text").collect())
    assert detect_language(no_docs, table).count() == 0
    assert {r.lang_pred for r in detect_language(docs, no_docs).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, docs, no_docs):
    chance = random.Random(4)
    made = [(i, _sentence(chance, 60).capitalize() + "." if i % 2 else "".join(chance.choices("#$%&| <>09", k=300)), i % 2) for i in range(300)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    found = score_quality(table, table.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in found) >= 95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert score_quality(docs, table.limit(0)).count() == docs.count()
    assert score_quality(no_docs, table).count() == 0
    assert isotonic([(0, 1, 2), (1, 0, 2), (2, 2, 2)]) == ([0.5, 2], [0.25, 1])


def test_urls_follow_the_longest_rule_then_the_model(spark):
    rules = {"good.org/": "allow", "good.org/ads/": "block"}
    urls = ["https://WWW.Good.org/a?x", "http://good.org/ads/1#y", "http://notgood.org", "good.org/a", None, "x://a.good.org", ""]
    urls += [f"http://good.org/ads/{i}" for i in range(50)] + [f"http://good.org/news/{i}" for i in range(50)] + ["http://new.net/ads/7", "http://new.net/news/7"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:5] for r in filter_urls(table, rules).collect()}
    assert found[0] == ("www.good.org", "/a", "good.org/", "allow")
    assert found[1] == ("good.org", "/ads/1", "good.org/ads/", "block")
    assert found[2][:3] == ("notgood.org", "", None)
    assert found[3][:3] == found[4][:3] == found[6][:3] == ("", "", None)
    assert [found[len(urls) - i][3] for i in (2, 1)] == ["block", "allow"]
    assert {r.verdict for r in filter_urls(table, {}).collect()} == {"allow"}
    assert filter_urls(table.limit(0), rules).count() == 0


def test_page_text_is_the_article(spark):
    text = "This is the story of a house that was built with care and for the people who live in it."
    page = (f"<html><head><title>x</title><script>if (a < b) '</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie notice'>We use the cookies</div>"
            f"<article><h1>A &amp; B</h1><p>{text}<p>Short  one.\n<p>{text}</article><aside>More of the same</aside><div id=comments><p>{text} I was first</div><footer>of the firm</footer>")
    assert main_text(page) == f"A & B {text} Short one. {text}"
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "<"), (4, "u", "<p>" * 5000)], "page_id long, url string, html string")
    found = sorted(map(tuple, extract_text(table).collect()), key=str)
    assert found[0] == (1, "u", main_text(page), len(main_text(page)))
    assert len(found) == 5 and found[1] == (2, None, "", 0)


def test_long_texts_in_scripts_without_spaces_are_kept():
    links = "<ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul>"
    for text in ("这座房子是为住在里面的人用心建造的。" * 20, "この家は住む人のために丁寧に建てられた。" * 20, "บ้านหลังนี้สร้างขึ้นเพื่อผู้อยู่อาศัย" * 20):
        assert main_text(f"<body>{links}<h1>{text[:9]}</h1><p>{text}</p><p>{text[:30]}</p>{links}") == f"{text[:9]} {text} {text[:30]}"
    assert main_text(f"<p>{'QmFzZTY0' * 40}</p>") == ""


@pytest.mark.parametrize("page", [
    "<body><div class='page has-sidebar'><h1>{0}</h1><p>{0}</p></div>",
    "<body><div class='nav-open'><h2>{0}</h2><p>{0}</p></div>",
    "<body><div class='sidebar'><div><article><p>{0}</p><p>{0}</p></article></div></div>",
    "<body><form id=page><main><p>{0}</p><p>{0}</p></main></form>",
    "<html><head><title>x</title><meta charset=utf-8><body><p>{0}<p>{0}",
    "<head><title>x</title><link rel=x><p>{0}<p>{0}",
    "<body><p class='notice'>{1}<p>{0}<div>{0}</div>",
    "<body><ul><li class='ad'>{1}<li>{0}<li>{0}</ul>",
    "<body><table><tr><td class='ad'>{1}<td>{0}<tr class='ad'><td>{1}<tr><td>{0}</table>",
    "<body><article><p>{0}<p>{0}<div id=comments><article><p>{1}</article></div></article>",
    "<body><article><p>{0}<p>{0}</article><div id=comments><article class='comment'><p>{1}</article></div>",
])
def test_page_furniture_does_not_take_the_article_along(page):
    text, other = "This is the story of a house that was built with care and for the people who live in it.", "We were the first of all who had this to say, and it was not the last that you hear."
    assert main_text(page.format(text, other)) == f"{text} {text}"


def test_targets_share_all_words_and_respect_the_limit(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 500}
    found = {r.source: r.target for r in mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [1.0, 2.0, 3.0]).collect()}
    assert found == pytest.approx({"a": 300, "b": 1280 * 2 / 3, "c": 30, None: 1280 / 3})


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs, no_docs):
    chance = random.Random(6)
    table = spark.createDataFrame([(i, _sentence(chance, chance.randrange(5, 50)), f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    runs = []
    for _ in range(2):
        mixed = mixing.with_copies(table, mixing.plan_mix(table, [1.0, 2.0, 3.0])).withColumn("size", mixing.word_count())
        runs.append(sorted((r.doc_id, r.copies) for r in mixed.collect()))
    assert runs[0] == runs[1] and max(c for _, c in runs[0]) <= 3
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target
    assert mixing.with_copies(docs, mixing.plan_mix(docs, [1.0])).count() == docs.count()
    assert mixing.with_copies(no_docs, mixing.plan_mix(no_docs, [1.0])).count() == 0


def test_shards_are_even_gapless_and_a_new_map_moves_little(spark, tmp_path, docs, no_docs):
    table = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    found = shards.place(table, 6).collect()
    totals = [sum(r["size"] for r in found if r.shard == i) for i in range(6)]
    assert max(totals) - min(totals) <= 0.01 * min(totals)
    for i in range(6):
        assert sorted(r.slot for r in found if r.shard == i) == list(range(sum(r.shard == i for r in found)))
    sizes = [size for size, _ in shards.slot_totals(table.select(shards.slot_of().alias("virtual_slot"), shards.record_size().alias("size")))]
    old = shards.first_map(sizes, 6)
    new = shards.rebalance(old, sizes, 7)
    assert sum(a != b for a, b in zip(old.shards, new.shards, strict=True)) <= shards.SLOTS / 5
    for kept in (old, new):
        kept.save(spark, str(tmp_path / "map"))
    assert shards.SlotMap.load(spark, str(tmp_path / "map")) == new and shards.SlotMap.load(spark, str(tmp_path / "map"), 1) == old
    assert shards.place(docs, 3).count() == docs.count() and shards.place(no_docs, 3).count() == 0


def test_every_stage_keeps_columns_and_takes_odd_and_empty_tables(spark, tmp_path, docs, no_docs):
    spark.createDataFrame([(1, "a test item that no text holds at all")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path))
        assert set(docs.columns) <= set(kept.columns), name
        assert kept.count() > 0 and stage(spark, no_docs, str(tmp_path)).count() == 0, name


@pytest.mark.parametrize("article", [
    "Rano mieszkańcy usłyszeli głośny huk, potem przyjechała straż pożarna, policjanci zamknęli ulicę, autobusy pojechały objazdem przez rynek.",
    "Kaupungin uusi kirjasto avattiin tänään, kävijöitä riitti aamusta iltaan, lapset löysivät satuhuoneen, aikuiset lukusalin ja kahvilan.",
    "Sáng nay thành phố mở cửa thư viện mới, nhiều người đến đọc sách, trẻ em nghe kể chuyện, người lớn uống cà phê bên cửa sổ."])
def test_articles_between_link_lists_stay(article):
    links = "<ul>" + "".join(f'<li><a href="/{i}">Some other page {i}</a></li>' for i in range(9)) + "</ul>"
    assert main_text(f"<body>{links}<div><p>{article}</p></div>{links}</body>") == article


def test_figures_and_linked_paragraphs_of_an_article_stay():
    page = """<body><ul><li><a href="/">Home</a></li></ul><article><h1>Title</h1><p><a href="/a">See the report</a></p>
      <figure><blockquote>A quote.</blockquote><img src="x"><figcaption>A caption.</figcaption></figure></article></body>"""
    assert main_text(page) == "Title See the report A quote. A caption."
