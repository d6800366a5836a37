"""Corpus operators against plain versions of the same rules, on small texts made up here."""

import hashlib
import io
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeworks.llm import (
    host_rules, license_templates, page_text, phrase_index, sentence_spans, shingle_join, surrogates, url_filter, warc,
)
from lakeworks.session import fresh_folder

DOCS = "doc_id long, text string, source string, word string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("", "n", "sta", "vor", "é")]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n)).capitalize() + "."


def made_up(seed=1, n=60):
    """Random texts with exact copies, near copies, shared passages, repeated words and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(sentence(rng, rng.randint(3, 15)) for _ in range(rng.randint(1, 12))) for _ in range(n)]
    shared = " ".join(sentence(rng, 12) for _ in range(5))
    texts += [texts[0], texts[1], texts[2].upper()]
    texts += [re.sub(r"\w+", "zzz", texts[i], count=1) for i in range(20)]
    texts += [f"{sentence(rng, 30)} {shared} {sentence(rng, 30)}" for _ in range(4)]
    texts += ["ha " * 50, None, "", " \t\n", "one", "one two", "x" * 200_000, "word " * 30_000, "a\nb c\na\n\n b c\nb c", "ümlaut ÄÖ 12"]
    return [(i, t, None if i % 7 == 0 else f"host{i % 3}", "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_host_rules_count_like_plain_python(docs):
    for r, (_, text, _, _) in zip(host_rules.judge(docs).orderBy("row.doc_id").collect(), made_up()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert r.c["n_words"] == len(words) and r.c["word_chars"] == sum(map(len, words))
        assert r.c["n_dup_lines"] == len(lines) - len(set(lines))
        assert r.c["n_repeat_words"] == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert r.row["word"] == "extra"


def test_strict_host_needs_every_rule(spark):
    rng = random.Random(3)
    plain = lambda: " ".join(sentence(rng, 12) for _ in range(4))
    noisy = lambda: plain().replace(" ", " ### ")
    rows = [(i, noisy(), "bad", "") for i in range(40)] + [(100, plain(), "bad", ""), (101, noisy(), "good", "")]
    rows += [(200 + i, plain(), "good", "") for i in range(40)]
    kept = {r.doc_id for r in host_rules.keep_good(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {100, 101, *range(200, 240)}


def test_symbols_fail_on_ordinary_hosts_too(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(sentence(rng, 12) for _ in range(4))
    noisy = lambda: plain().replace(" ", " ### ")
    rows = [(i, noisy() if i % 8 == 0 else plain(), f"host{i % 5}" if i % 3 else None, "") for i in range(160)]
    kept = {r.doc_id for r in host_rules.keep_good(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {i for i in range(160) if i % 8}


@pytest.mark.parametrize("similarity, k", [(85, 4), (80, 5), (50, 2)])
def test_similar_classes_equal_all_pairs(docs, similarity, k):
    sets = {}
    for i, text, _, _ in made_up():
        w = spaced(text)
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = shingle_join.similar_classes(docs, similarity, k).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), find(i)) for i, s in sets.items()}


def test_large_cluster_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    rng = random.Random(5)
    text = [rng.choice(VOCABULARY) + str(i) for i in range(100)]
    rows = []
    for i in range(40):  # a chain: neighbours are alike, the ends are not
        text[2 * i] = f"new{i}"
        rows.append((i, " ".join(text), "", ""))
    got = shingle_join.similar_classes(spark.createDataFrame(rows, DOCS), 85, 1).collect()
    assert {r.component_id for r in got} == {0}


def test_block_search_keeps_sets_just_below_the_threshold_apart(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    rng = random.Random(6)
    common = [f"all{i}" for i in range(80)]
    rows, sets = [], []
    for i in range(30):  # with 80 of 94 words in common two are linked (85 %), with 80 of 95 they aren't
        own = [f"own{i}x{j}" for j in range(7 + i % 2)]
        sets.append({*common, *own})
        rows.append((i, " ".join(rng.sample(common + own, len(common + own))), "", ""))
    linked = lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    assert not linked(sets[0], sets[1]) and linked(sets[0], sets[2])
    want = {i: min(j for j in range(30) if j == i or linked(sets[i], sets[j])) for i in range(30)}
    assert set(want.values()) == {0, *range(1, 30, 2)}
    got = shingle_join.similar_classes(spark.createDataFrame(rows, DOCS), 85, 1).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_searched_parts_of_a_large_cluster_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 50)
    rows = [(1, 1_000, i, [i], 0, i % 2 == 0) for i in range(1_000)]  # half of the sets aren't like their leader
    rows += [(c, 10, 10 * c + i, [i], 10 * c, i < 5) for c in range(1_000, 1_020) for i in range(10)]
    compared = spark.createDataFrame(
        rows, "cluster long, members long, set_id long, hashes array<long>, leader long, linked boolean")
    parts = shingle_join.search_blocks(compared).toPandas()
    assert parts.groupby(["group", "asking", "asked"]).size().max() < 3 * 50
    large = parts[parts["asking"] >= 0]
    asked = defaultdict(list)
    for _, part in large.groupby(["asking", "asked"]):
        for i in part.loc[part["asks"], "set_id"]:
            asked[i] += list(part.loc[part["stored"], "set_id"])
    assert set(asked) == set(range(1, 1_000, 2))
    assert all(sorted(x) == list(range(1_000)) for x in asked.values())  # each set is asked once
    small = parts[parts["asking"] < 0]
    assert sorted(small["set_id"]) == list(range(10_000, 10_200)) and small["asks"].sum() == 100


def test_index_counts_only_terms_of_the_query():
    index = shingle_join.SetIndex([shingle_join.np.array([5])])
    assert list(index.search(shingle_join.np.array([3, 5]), 85, lambda i: False)) == []


def test_phrases_found_like_plain_search(spark, docs):
    texts = {i: t for i, t, _, _ in made_up()}
    items = [("a", " ".join(texts[5].split()[:14])), ("b", texts[84]), ("c", "one two"), ("d", None), ("e", "!"), ("f", "nowhere at all"), ("a", "one")]
    windows = defaultdict(set)
    for name, t in items:
        w = alphanumeric(t)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(name)
    got = {r.doc_id: r for r in phrase_index.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        w, hit, names = alphanumeric(text), set(), set()
        for run, of in windows.items():
            for j in range(len(w) - len(run) + 1):
                if tuple(w[j:j + len(run)]) == run:
                    hit.update(range(j, j + len(run)))
                    names |= of
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(w), len(hit), len(names))
        assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_surrogates_keep_type_and_distinctness():
    key = b"test"
    # invented people and numbers
    text = "Mr. John Smith, +1 (212) 555-0100, john.smith@example.com, 4111 1111 1111 1111, 10.1.22.133, token = \"00ff00ff00ff\""
    new, found = surrogates.replace_text(text, key)
    assert set(found) == {"name", "phone", "email", "card", "ip", "secret"}
    assert re.sub(r"[A-Za-z0-9]", "x", new) == re.sub(r"[A-Za-z0-9]", "x", text) or "Mr. " in new
    assert surrogates.luhn(re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0])
    assert re.search(r'token = "[0-9a-f]{12}"', new) and not {"Smith", "555-0100", "4111"} & set(re.split(r"[ ,]", new))
    assert surrogates.replace_text(text, key)[0] == new != surrogates.replace_text(text, b"other")[0]
    ips = [f"10.0.{a}.{b}" for a in range(10) for b in range(100)]
    made = {surrogates.surrogate("ip", ip, key) for ip in ips}
    assert len(made) == len(ips) and all(surrogates._ip(m) for m in made)
    given = surrogates.GIVEN_NAMES["female", "cyrillic"]
    assert {surrogates.another(n, given, key, "given") for n in given} == set(given)
    clean = "On 2024-01-02 version 1.2.3 had 12 345 users."
    assert surrogates.replace_text(clean, key) == (clean, {})


def test_long_secrets_are_replaced_to_their_end():
    rng = random.Random(7)
    value = "".join(rng.choice("abcdefghkmnprstuvwxyzABCDEFGH0123456789") for _ in range(3000))  # a made-up token
    new, found = surrogates.replace_text(f"token={value} end", b"k")
    made = re.fullmatch(r"token=(\w{3000}) end", new)[1]
    assert found == {"secret": 1} and not any(value[i:i + 12] in made for i in range(len(value) - 11))
    other = value[:-1] + ("1" if value[-1] != "1" else "2")
    assert surrogates.replace_text(f"token={other} end", b"k")[0] != new


# Made-up people; the last ones have given names that aren't listed.
PEOPLE = """Jennifer Miller|Ahmed Khan|John McDonald|John O'Brien|Siobhan O’Neill|Łukasz Wiśniewski|Jiří Dvořák
Priya Raghunathan|Kwame Mensah|Hiroshi Tanabe|Anna-Maria Weber|Peter F. Hartmann|Maria de la Cruz|Emily Smith-Jones|Zeynep Yıldız
Екатерина Соколова|Артём Кузнецов|Γιάννης Παπαδάκης|Chiara D'Angelo|Robert DeVito|Björn Åkesson|Fatima al Rashidi|Noah Fitzgerald
Ludwig van Houten|Xanthippe Lorne|Thorgal Brandt|Quillon Reeve""".replace("\n", "|").split("|")


def test_recall_of_names():
    missed = []
    for person in PEOPLE:
        new, found = surrogates.replace_text(f"Yesterday {person} signed the paper.", b"k")
        if found != {"name": 1} or person.split()[-1] in new or person.split()[0] in new:
            missed.append(person)
    assert missed == PEOPLE[-4:]
    for clean in ("The New York Times wrote about it.", "Annapolis Harbour and Johnson Street are closed.", "Die Neue Zeitung schrieb es."):
        assert surrogates.replace_text(clean, b"k") == (clean, {})


def test_surname_alone_follows_the_full_name():
    # Made-up sentences.
    new, found = surrogates.replace_text("Anna Weber met John May. Later Weber left, as one may. May stayed. Weberian.", b"k")
    full, alone = re.match(r"\w+ (\w+) met \w+ \w+\. Later (\w+) left, as one may\. May stayed\. Weberian\.$", new).groups()
    assert full == alone != "Weber" and found == {"name": 3}
    assert surrogates.replace_text("Weber left.", b"k") == ("Weber left.", {})


def test_surrogates_in_a_table(docs):
    out = surrogates.replace_private(docs, counts="private").collect()
    assert sorted((r.doc_id, r.text, r.source, r.word) for r in out) == sorted(made_up(), key=lambda r: r[0]) and not any(r.private for r in out)


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "x" * 200), (2, None, "x" * 200), (3, "http://b.example/", None), (4, "u", ""), (5, "u", "é" * 60), (6, "u", "short"), (7, "u", "short")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_folder(spark, "warc"))
    got = {int(r.record_id): r for r in warc.read_archives(archives).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert got[i].record_type == ("revisit" if i == 2 else "response") and (i == 2 or bytes(got[i].payload) == body)
    assert got[2].refers_to == "1"


def test_archive_faults_are_found():
    record = warc.encode("1", "u", "2024-01-01T00:00:00Z", b"body", hashlib.sha256(b"body").hexdigest(), 4, None)
    out = io.BytesIO()
    warc.write_archive(out, iter([record.replace(b"body", b"%04d" % i) if i else record for i in range(1)]))
    assert [r.payload for r in warc.read_archive(io.BytesIO(out.getvalue()))] == [b"body"]
    for bad in (record.replace(b"body", b"bodx"), record.replace(b"body", b"bo"), b"WARC/1.1\r\n\r\n", b""):
        with pytest.raises(warc.BadArchive):
            warc.decode(bad)
    with pytest.raises(warc.BadArchive):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-3])))


def test_repeated_passages_go_once(docs):
    rows = {i: t for i, t, _, _ in made_up()}
    got = {r.doc_id: r for r in sentence_spans.remove_repeats(docs).collect()}
    shared = [i for i, t in rows.items() if t and sum(t[-700:-350] in (o or "") for o in rows.values()) > 1 and 83 <= i < 87]
    assert got.keys() == rows.keys() and got[len(rows) - 9].text is None
    first = got[83]
    assert first.text == rows[83] and first.n_removed == 0
    for i in (84, 85, 86):
        assert got[i].n_removed >= 50 and len(got[i].text) < len(rows[i]), shared


def test_license_automata():
    a = license_templates.compile_template("x", "one two [[maybe [[very]] so]] three {{2}} four")
    words = license_templates.words.words_of

    def accepts(text):
        import pyarrow as pa
        h = words(pa.array([text])).hashes
        return a.accept(h, 0, len(h)) == len(h)

    assert all(map(accepts, ["One, two three four", "one two maybe so three four", "one two maybe very so three a b four"]))
    assert not any(map(accepts, ["one two maybe three four", "one two three a b c four", "one three four", "one two three"]))
    for bad in ("one", "[[one]] two three", "one two [[three", "one two ]]"):
        with pytest.raises(ValueError):
            license_templates.compile_template("x", bad)


def test_licenses_per_document(spark):
    texts = ["Released under the MIT License. Under the  MIT-license!", "CC BY-NC 4.0", "under the mit", None, license_templates.TEMPLATES["isc"], "cc\nby\nnc"]
    got = license_templates.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (2, 1, 5, "mit", "mit"), (1, 0, 0, "cc-by-nc", "cc-by-nc"), (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", "isc"),
        (1, 0, 0, "cc-by-nc", "cc-by-nc")]
    assert got[4].score == 1 and got[3].score == 0


def test_url_rules_and_model(spark):
    rng = random.Random(2)
    good = [f"https://news{rng.randint(0, 99)}.com/story/{rng.choice(VOCABULARY)}" for _ in range(300)]
    bad = [f"http://x{rng.randint(0, 99)}.net/fr/casino-{rng.choice(VOCABULARY)}-win" for _ in range(300)]
    odd = ["HTTP://WWW.Example.COM/en/x?y", "https://a.example.com/en/", "notexample.com", None, "", "http://q.org/fr/casino-win", "http://q.org/story/kan", "s://com", "s://xcom/"]
    urls = good + bad + odd
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert {r.verdict for r in got[:300]} == {"allow"} and {r.verdict for r in got[300:600]} == {"block"}
    assert [(r.host, r.path, r.rule) for r in got[600:]] == [
        ("www.example.com", "/en/x", "www.example.com/en/"), ("a.example.com", "/en/", "example.com/en/"), ("", "", None), ("", "", None), ("", "", None),
        ("q.org", "/fr/casino-win", None), ("q.org", "/story/kan", None), ("com", "", None), ("xcom", "/", None)]
    assert (got[605].verdict, got[606].verdict) == ("block", "allow")


def test_url_scores_use_exact_counts(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    urls = ["http://a." + ("com/" if i % 2 else "net/fr/") + "".join(rng.choice(letters) for _ in range(40)) for i in range(4000)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    held_out = {r.page_id for r in table.where(F.pmod(F.xxhash64("url"), F.lit(url_filter.HELD_OUT)) == 0).collect()}
    counts = {False: Counter(), True: Counter()}
    for i, url in enumerate(urls):
        for at in range(len(url) if i not in held_out else 0):
            for k in range(url_filter.ORDER + 1):
                before = url[max(0, at - k):at]
                counts[i % 2 == 0].update([(k, before, url[at]), (k, before)])

    def chance(of, url, at):
        p = 1 / 256
        for k in range(url_filter.ORDER + 1):
            before = url[max(0, at - k):at]
            p = (of[k, before, url[at]] + url_filter.SMOOTHING * p) / (of[k, before] + url_filter.SMOOTHING)
        return p

    got = {r.page_id: r.score for r in url_filter.judge_urls(table).collect()}
    for i in range(0, 4000, 97):
        ratios = [math.log(chance(counts[False], urls[i], at) / chance(counts[True], urls[i], at)) for at in range(len(urls[i]))]
        assert got[i] == pytest.approx(sum(ratios) / len(ratios), abs=1e-9)


# Pages with layouts that the model hasn't been taught.
HELD_OUT = """<body><nav><a href=x>Home</a></nav><div class="cookie notice">Cookies are used on this site, as everywhere.</div><article><h1>T &amp; U</h1>
<p>First  part<br>goes <b>on</b> here.</p><script>var t="</p><p>no";</script><!-- <p>no</p> --><p>Second part, &eacute;.</article>
<div class="comments"><p>I do not agree with any of this, as I said before.</p></div><footer>&copy; someone</footer>"""


def test_page_text(spark):
    pages = [(1, "u", HELD_OUT), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href=x>Home</a></nav>")]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert got[0].text == "T & U\nFirst part goes on here.\nSecond part, é." and got[0].n_chars == len(got[0].text)
    assert [r.text for r in got[1:]] == ["", "", ""]


def test_viterbi_is_the_best_labelling():
    from itertools import product

    model = page_text.default_model()
    blocks = page_text.blocks_of(HELD_OUT)

    def value(labels):
        own = sum(model.weights.get(f, 0) for b, y in zip(blocks, labels) if y for f in b.features)
        return own + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

    assert value(model.label(blocks)) == pytest.approx(max(map(value, product((0, 1), repeat=len(blocks)))))
