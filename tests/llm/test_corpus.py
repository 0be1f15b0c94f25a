"""Corpus operators against brute-force versions on small made-up texts.

The texts include nulls, empty and very long ones, copies, near copies, repeated
rows and columns whose names the operators use themselves.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from costscope.llm import (
    byte_dedup,
    cuckoo,
    decontamination,
    html_text,
    line_dedup,
    packing,
    set_join,
    shards,
    token_counts,
    toxicity,
    vector_search,
    word_dedup,
)
from costscope.llm.components import components, stored

SPACE = "\x20\x09-\x0d"


def _texts() -> dict[int, str | None]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(800)] + ["Été", "ß", "A1", "x.y"]
    passage = " ".join(rng.choices(vocabulary, k=130))
    texts: dict[int, str | None] = {0: None, 1: "", 2: "  \n\t", 3: "a b", 4: "A  b", 5: "x" * 30_000,
                                    62: "one <|endoftext|> two<|endoftext|>"}
    base = rng.choices(vocabulary, k=150)
    for i in range(6, 60):
        words = rng.choices(vocabulary, k=rng.randint(1, 200))
        kind = i % 6
        if kind == 0:
            words[len(words) // 2:0] = [passage]
        elif kind == 1:
            words = [word if rng.random() > 0.012 else "changed" for word in base]
        texts[i] = "\n".join(" ".join(words[j:j + 17]) for j in range(0, len(words), 17))
    texts[60] = texts[20]
    texts[61] = texts[8].upper() + "\n" + texts[9]
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, i, "k") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket long, keys string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_repeated_passages_match_brute_force(docs, empty):
    words = {i: re.findall(f"[^{SPACE}]+", text or "") for i, text in TEXTS.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    for row in word_dedup.remove_repeated_passages(docs).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(word for j, word in enumerate(own) if j not in gone)
    assert word_dedup.remove_repeated_passages(empty).count() == 0


def test_repeated_bytes_match_brute_force(docs, empty):
    data = {i: (text or "").encode() for i, text in TEXTS.items()}
    counts = Counter(text[k:k + 400] for text in data.values() for k in range(len(text) - 399))
    for row in byte_dedup.remove_repeated_bytes(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 399):
            if counts[own[k:k + 400]] > 1:
                gone[k:k + 400] = True
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())
        assert row.n_spans == np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1)
        assert bytes(row.kept) == bytes(byte for byte, out in zip(own, gone) if not out)
    assert byte_dedup.remove_repeated_bytes(empty).count() == 0


def _kept_lines(texts: dict[int, str | None]) -> dict[int, str]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(lower)
    first: dict[str, int] = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    return {i: "\n".join(line for line in (text or "").split("\n") if len(key(line)) < 10 or first[key(line)] == i)
            for i, text in texts.items()}


def test_repeated_lines_match_brute_force(docs, empty):
    assert {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs).collect()} == _kept_lines(TEXTS)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_deleted_documents_leave_no_trace_in_the_line_index(docs):
    count = shards.bucket_count(docs)
    left = docs.where("doc_id not in (8, 20)")
    old, new = shards.place(docs, count), shards.place(left, count)
    stored = line_dedup.line_references(old, count)
    revised = stored.union(line_dedup.withdraw(stored, 1)).union(line_dedup.line_references(new, count, step=1))
    kept = line_dedup.drop_repeated_lines(left, revised)
    assert {row.doc_id: row.text for row in kept.collect()} == _kept_lines({i: t for i, t in TEXTS.items() if i not in (8, 20)})


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 30_000)
    held = cuckoo.CuckooFilter(len(keys))
    assert held.insert(keys) and held.contains(keys).all()
    held.delete(keys[:10_000])
    assert held.contains(keys[10_000:]).all() and held.contains(keys[:10_000]).mean() < 0.01


@pytest.mark.parametrize("group", [set_join.GROUP, 2])
def test_similarity_join_matches_all_pairs(docs, empty, monkeypatch, group):
    monkeypatch.setattr(set_join, "GROUP", group)
    monkeypatch.setattr(set_join, "ASKING", 4 * group)

    def shingles(text):
        words = re.findall(f"[^{SPACE}]+", (text or "").lower())
        return {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()

    sets = {i: shingles(text) for i, text in TEXTS.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in set_join.join_similar(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert set_join.join_similar(empty).count() == 0


def test_common_phrases_do_not_keep_documents_open(spark, monkeypatch):
    # made-up texts: 400 documents that share half of their phrases with many others, but none with enough of any one
    rng = random.Random(5)
    phrases = [" ".join(f"p{i}w{k}" for k in range(12)) for i in range(40)]
    own = lambda i: [" ".join(f"d{i}q{j}w{k}" for k in range(12)) for j in range(10)]
    texts = [" ".join([*rng.sample(phrases, 10), *own(i)]) for i in range(400)]
    written = {}
    monkeypatch.setattr(set_join, "stored", lambda df, name: written.setdefault(name, stored(df, name)))
    found = set_join.join_similar(spark.createDataFrame([*enumerate(texts), (400, texts[7] + " end")], "doc_id long, text string"), 4, 85).collect()
    assert {row.doc_id: row.component_id for row in found} == {**{i: i for i in range(400)}, 400: 7}
    assert written["undecided"].count() == 0


def test_large_components_are_linked_once(spark):
    # 1 to 700 and 1001 to 1600 are near copies of two texts that share much; 2000 is near both, 3000 near neither
    base = list(range(100))
    rows = [(i, 1, sorted([*base, 10_000 + i])) for i in range(1, 701)]
    rows += [(i, 1001, sorted([*base[:70], *range(500, 530), 10_000 + i])) for i in range(1001, 1601)]
    rows += [(2000, 2000, [*base[:85], *range(500, 515)]), (3000, 3000, [*base[:50], *range(700, 750)])]
    labelled = spark.createDataFrame(rows, "doc_id long, component long, tokens array<long>")
    links = set_join._links_by_matrix(labelled, 4, set_join.Similarity(73)).collect()
    assert {tuple(sorted(link)) for link in links} == {(1, 2000), (1001, 2000)}
    assert len(links) < 20


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 50)] + [(3, 2)], "a long, b long")
    assert {row.node: row.component for row in components(links).collect()} == {**{i: 20 for i in range(20, 51)}, 2: 2, 3: 2}


def test_packing_is_an_exact_round_trip(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in TEXTS.items()}
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs.coalesce(1), capacity=512).collect():
        documents[row.doc_id].append((row.start, np.frombuffer(row.token_ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {i: sum((part for _, part in sorted(parts)), []) for i, parts in documents.items()} == ids
    sizes = []
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        sizes.append(ends[-1])
    assert max(sizes) == 512 and sum(size < 512 for size in sizes) <= 1
    assert packing.pack_documents(empty).count() == 0


def test_tokens_equal_the_tokenizers_own():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        definition = file.read()
    tokenizer, own = Tokenizer.from_str(definition.decode()), packing.ByteBpe(definition)
    rng = random.Random(6)
    for _ in range(300):
        parts = [chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(20)]
        text = "".join(part + rng.choice(["", " ", "\n", "'ll", "7", "<|endoftext|>"]) for part in parts)
        assert own.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_differencing_gives_nearly_equal_windows():
    sizes = np.random.default_rng(2).integers(1, 100, 400).tolist()
    windows = packing.differencing(sizes, 20)
    assert sorted(i for window in windows for i in window) == list(range(400))
    sums = [sum(sizes[i] for i in window) for window in windows]
    assert max(sums) - min(sums) <= 3


def test_benchmark_windows_match_brute_force(spark, docs, empty):
    items = [("a", " ".join(TEXTS[10].split()[3:25])), ("b", "w1"), ("c", None), (None, "!"), ("a", "w2 w3")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda text: word.findall((text or "").translate(lower))
    for row in decontamination.find_benchmark_passages(docs, benchmark).collect():
        own, hits, found = split(TEXTS[row.doc_id]), set(), set()
        for item, text in items:
            words = split(text)
            for k in range(max(len(words) - 9, 1) if words else 0):
                window = words[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hits |= set(range(at, at + len(window)))
                        found.add(item)
        assert (row.n_words, row["hits"], row["items"]) == (len(own), sorted(hits), sorted(found))
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0


def test_search_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(0, 900, 3)] + [(1, None), (2, [None] * 8), (4, [float("nan")] * 8)]
    rows += [(5, rows[7][1]), (7, rows[7][1])]
    vectors = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    held = {row.vec_id: np.array(row.vector) for row in vectors.collect()}
    assert not {1, 2, 4} & set(held)
    expected = set()
    for query in (i for i in held if i % 50 == 0):
        best = sorted((-int(held[query] @ vector), i) for i, vector in held.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(row) for row in vector_search.search(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected


def test_edited_token_counts_equal_a_full_count():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    rng = random.Random(5)
    text = "\n ".join(filter(None, TEXTS.values()))[:12_000]
    tree = token_counts.TokenTree(text, count)
    for _ in range(60):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 1, 5, 900]))
        new = rng.choice(["", " ", "x", "\n\n", " two words", "'s", "<|endoftext|>"])
        tree.replace(start, end, new)
        text = text[:start] + new + text[end:]
        assert tree.tokens == count(text)


def test_toxicity_is_learned_from_examples(spark):
    # made-up insults stand for toxic text
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=40) + (["grobian", "grobians"] if i % 5 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {row.doc_id: row.predicted for row in toxicity.score_toxicity(docs, labels).collect()}
    assert found == {**{i: int(i % 5 == 0) for i, _ in rows}, 900: 0, 901: 0}
    assert toxicity.score_toxicity(docs, labels.where("false")).where("predicted = 1").count() == 0


def test_rare_insults_get_a_weight_in_large_samples():
    # made-up insults: one in most toxic texts, the other in 1 of 125
    rng = random.Random(7)
    plain = [f"word{i}" for i in range(300)]
    features = lambda *insults: toxicity._features(" ".join(rng.choices(plain, k=20) + list(insults)), {})
    toxic = [features("schuft" if i % 125 == 0 else "grobian") for i in range(2_500)]
    rest = [features(*["grobian"] * (i % 20 == 0)) for i in range(5_000)]
    weights, bias = toxicity.train(toxic, rest, 0.05)
    assert weights[features("schuft")].sum() + bias > 0 > weights[features()].sum() + bias


def test_main_text_follows_the_hosts_layout(spark):
    body = "<p>One &amp; <b>tw</b>o<br>three</p><p>" + "long text " * 9 + "</p>"
    page = ("<html><head><title>T</title></head><body><nav><a>menu</a></nav><div class='post-{0}'><article>{1}"
            "<section class=comments>{2}</section></article></div><footer>f</footer>")
    rows = [(i, f"http://h/{i}", page.format(i, body, "reply " * 3)) for i in range(5)]
    rows += [(9, None, None), (10, "x", ""), (11, "http://h/9", "<script>var a='<p>no</p>'</script>")]
    found = {row.page_id: row.text for row in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "One & two three " + " ".join(["long text"] * 9)
    assert found == {**{i: text for i in range(5)}, 9: "", 10: "", 11: ""}


@pytest.mark.parametrize("page", [
    "<body><form id=f><nav>menu</nav><div>{0}</div><div class=comments>{1}</div></form>",
    "<body><div class='content no-sidebar'><p>{0}</p></div><div class=site-footer>{1}</div>",
    "<body><div class=sidebar-right><div class=search>find</div><p>{0}</p></div>",
    "<body><form><article>{0}</article></form><p>about us</p><div class=related><article>{1}</article></div>",
])
def test_containers_around_the_article_are_not_noise(page):
    article, noise = "long text " * 20, "a reply " * 9
    kept = " ".join(text for _, noisy, text in html_text.blocks_of(page.format(article, noise)) if not noisy)
    assert article.strip() in kept and "reply" not in kept and "menu" not in kept and "find" not in kept


def test_main_text_keeps_what_is_outside_lists(spark):
    page = "<html><body><nav>menu</nav><div class=post><p>{0}</p><ul><li>{1}</li></ul><blockquote>{2}</blockquote></div>"
    parts = {0: ("start", "item " * 40, "end"), 1: ("start", "item " * 40, "end"), 2: ("long text " * 40, "item", "end")}
    rows = [(i, f"http://h/{i}", page.format(*part)) for i, part in parts.items()]
    rows += [(3, "http://single/", page.format(*parts[0])), (4, "http://h/4", "<p>outside</p><div class=post>inside</div>")]
    found = {row.page_id: row.text for row in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    texts = {i: " ".join(" ".join(part).split()) for i, part in parts.items()}
    assert found == {**texts, 3: texts[0], 4: "outside inside"}


def test_long_runs_of_white_space_keep_their_tokens(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        own = packing.ByteBpe(file.read())
    assert len(own.ids(" " * 2_000_000 + "x")) == 2_000_000
    assert len(own.ids("a" + "\n" * 2_000_000)) == 1_000_001
    monkeypatch.setattr(packing, "LONG_SPACE", re.compile(packing.LONG_SPACE.pattern.replace("100000", "3")))
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice([" ", "   ", "\n\n\n", "\t \n", "a", "bc", "1", ".", "<|endoftext|>", "\u3000", "\xa0", "'s"]) for _ in range(12))
        assert own.ids(text).tolist() == own.encoding.encode(text, allowed_special="all")


def test_personal_data_matches_a_plain_pattern_at_any_length():
    # made-up addresses and numbers
    plain = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w|\+?\d(?:[ ()/-]?\d){6,}")
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice(["@", "@", ".", "a", "+", "-", "1", "23", "4567", "1234567", " ", "(", "\u00e9", "x@y.z"]) for _ in range(14))
        assert list(token_counts.personal_data(text)) == [match.span() for match in plain.finditer(text)]
    for text in ("x" * 2_000_000, "x" * 1_000_000 + "@" + "y" * 1_000_000, "@" * 1_000_000, "a@" * 500_000):
        assert not list(token_counts.personal_data(text))


def test_masked_counts_equal_counts_of_masked_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        own = packing.ByteBpe(file.read())
    texts = {i: (text or "") + (f" call +49 30 1234{i:03} or x{i}@example.org now" if i % 3 else "") for i, text in TEXTS.items()}
    frame = spark.createDataFrame([(i, text, 5) for i, text in texts.items()], "doc_id long, text string, n_tokens int")
    for row in token_counts.count_after_edits(token_counts.mask_edits(frame)).collect():
        masked = re.sub(r"\+?\d(?:[ ()/-]?\d){6,}|[\w.+-]+@[\w-]+\.[\w.-]*\w", "[masked]", texts[row.doc_id])
        assert (row.n_tokens, row.n_tokens_after) == (len(own.ids(texts[row.doc_id])), len(own.ids(masked)))


def test_odd_markup_keeps_the_text_around_it():
    read = lambda html: html_text.main_text(html_text.blocks_of(html), None)
    assert read("<p title=it's>one</p><p>two it's</p>") == "one two it's"
    assert read('<p>a</p><img alt="5" tall"><p>b</p>') == "a b"
    assert read('<p>a</p><p>b <a href="x') == "a b"
    parts = "".join(f'<div class="{name}">{name}</div>' for name in ("social-science", "alert-fatigue", "notice-period", "cookie-notice", "site-footer"))
    assert read(f"<article><p>text</p>{parts}</article>") == "text social-science alert-fatigue notice-period"
    for html in ("<a " * 200_000, '<a b="' * 200_000, "<!-- " * 200_000):
        assert read("<p>x" + html) == "x"
    assert read("<ul><li>x" * 5_000) == " ".join("x" * 5_000)


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_pages_of_a_large_host_are_read_in_parts(spark, monkeypatch, limit):
    monkeypatch.setattr(html_text, "BROADCAST_BYTES", limit)
    rows = [(i, "https://one.example/a" if i else None, f"<body><nav>m</nav><article><p>text {i}</p></article></body>", "h", 1) for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, part int")
    assert {row.page_id: row.text for row in html_text.extract_main_text(pages).collect()} == {i: f"text {i}" for i in range(90)}
    assert html_text.extract_main_text(pages.where("false")).count() == 0
