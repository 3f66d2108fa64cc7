"""Page, archive, vector and chat operators on small tables with odd rows. All content is made up."""

import base64
import glob
import gzip
import hashlib
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from signoff.llm import chat_parts, html_template, language_evidence, multi_index, warc_archive
from signoff.llm.common import new_folder

PAGES = "page_id long, url string, html string, root string"


def article_page(k, body):
    return (
        f'<!DOCTYPE html><html><head><title>T{k}</title><script>if (a < b) {{ x = "</p>"; }}</script><style>p {{}}</style></head><body>'
        f'<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div><header>Site name</header>{body}'
        "<aside>More news</aside><form><p>Mail</p><button>Send</button></form><footer>&copy; site</footer></body></html>"
    )


def test_articles_lose_all_furniture(spark):
    body = (
        "<article><h1>A&amp;B &lt;1&gt;</h1><p>First <b>bold</b>,\n  line<br>two.<p>Second&nbsp;part<!-- no --></p><ul><li>x<li>y</ul>"
        '<div class="comments"><p>Nice one!</p></div></article>'
    )
    plain = '<div class="story"><p>Only {} here, which is long enough to be the main text of the page.</p><p>And {} more of it.</p></div><div class="tools">Print</div>'
    rows = [(k, f"https://a.example/{k}", article_page(k, body)) for k in range(6)]
    rows += [(20 + k, f"http://b.example/{k}", article_page(k, plain.format(k, k))) for k in range(6)]
    rows += [(40, None, None), (41, "x", ""), (42, "http://c.example", "just text"), (43, "http://c.example", "<article><p>cut &am"), (0, *rows[0][1:])]
    table = spark.createDataFrame([(*r, "x") for r in rows], PAGES)
    found = {r["page_id"]: r for r in html_template.extract_main_text(table).collect()}
    assert html_template.extract_main_text(table).count() == len(rows)
    assert {found[k]["text"] for k in range(6)} == {"A&B <1>\nFirst bold, line two.\nSecond part\nx\ny"}
    for k in range(6):
        assert found[20 + k]["text"] == f"Only {k} here, which is long enough to be the main text of the page.\nAnd {k} more of it."
    assert [found[k]["text"] for k in (40, 41, 42, 43)] == ["", "", "just text", "cut &am"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert html_template.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_hosts_without_articles_keep_all_blocks(spark):
    words = "which is long enough to hold nearly all of the text on this page and more of it " * 4
    body = '<div class="tools">Print</div><div class="content"><h1>Head {0}</h1><p>One {0} {1}</p><p>Two {0} {1}</p><ul><li>item {0}</li></ul>{2}</div>'
    quote = "<blockquote>Said once</blockquote>"
    rows = [(k, f"http://d.example/{k}", article_page(k, body.format(k, words, quote if k == 3 else ""))) for k in range(6)]
    rows += [(20 + k, f"http://e.example/{k}", f'<div class="tools">Print</div><div class="story">Only {k}</div>') for k in range(3)]
    found = {r["page_id"]: r["text"] for r in html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found.pop(20 + k) for k in range(3)] == ["Only 0", "Only 1", "Only 2"]
    assert found == {k: "\n".join([f"Head {k}", f"One {k} {words}".strip(), f"Two {k} {words}".strip(), f"item {k}", *["Said once"] * (k == 3)]) for k in range(6)}


def test_repeated_parts_nest_in_a_slot_of_the_template(spark):
    # Made-up pages: the headings are the same on all of them, and the steps differ in number and text.
    step = "<div><p>Step {0} of {1}</p></div>"
    body = "<div><b>Tools</b></div><section><h2>What to do</h2>{}<h2>That is all</h2></section>"
    rows = [(k, f"http://g.example/{k}", f"<html><body>{body.format(''.join(step.format(i, k) for i in range(k % 3 + 1)))}</body></html>") for k in range(6)]
    found = {r["page_id"]: r["text"] for r in html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "\n".join(["What to do", *[f"Step {i} of {k}" for i in range(k % 3 + 1)], "That is all"]) for k in range(6)}


def test_names_around_the_text_do_not_drop_it():
    text, ad = "<p>The text of the page, which is long enough.</p>", '<div class="ad">Buy</div>'
    comments = '<div class="comments"><article class="comment"><p>Nice one, and longer than the text it is about, by far!</p></article></div>'
    teasers = '<div class="related"><article>Other</article></div>'
    pages = [
        f'<body class="no-sidebar">{text}{ad}</body>',
        f'<body><article class="post has-comments">{text}{ad}</article></body>',
        f"<body><form>{ad}<div>{text}</div></form></body>",
        f'<div class="with-sidebar"><article>{text}</article>{ad}{comments}</div>',
        f'<main class="share">{text}{teasers}</main>',
        f'<div class="has-sidebar"><div>{text}</div>{ad}</div>',
    ]
    assert {html_template.main_text(page, None) for page in pages} == {"The text of the page, which is long enough."}


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/1", "same"), (2, "http://a/2\r\nX: y", "same"), (3, None, None), (4, "http://a/4", ""), (5, "u", "é" * 9), (5, "u", "é" * 9), (None, "n", "same")]
    table = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, key string")
    found = sorted(map(tuple, warc_archive.archived_pages(table).collect()), key=str)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    newest = {"same": 2, "": 4, "é" * 9: 5}
    want = []
    for page, _, text in pages:
        to = newest[text or ""]
        want.append((page, len((text or "").encode()), digest(text), "response" if page == to else "revisit", None if page == to else to))
    assert found == sorted(want, key=str)
    folder = new_folder(spark)
    warc_archive.write_archive(table, folder, least_bytes=5)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = warc_archive.read_archive(spark, folder)
    assert {(r["page_id"], r["record_type"]) for r in records.collect()} == {(p[0], "response") for p in pages}
    out = str(tmp_path / uuid.uuid4().hex)
    warc_archive.write_warc_files(records, out)
    read = []
    for file in glob.glob(f"{out}/*.gz"):
        data = gzip.open(file).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            read.append((fields["WARC-Record-ID"], rest[:size].partition(b"\r\n\r\n")[2].decode()))
            assert rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
    assert sorted(read) == sorted((f"<urn:page:{'none' if p is None else p}>", t or "") for p, _, t in pages)
    assert warc_archive.archived_pages(table.limit(0)).count() == 0


def test_damaged_payload_stops_the_read(spark):
    folder = new_folder(spark)
    warc_archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), folder)
    payloads = spark.read.parquet(f"{folder}/payloads")
    payloads.withColumn("payload", F.lit("other")).write.parquet(f"{folder}-b/payloads")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{folder}-b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_archive(spark, f"{folder}-b").collect()


def brute_vectors(rows, cosine):
    """{id: (links, smallest id reachable)}; only vectors of equal length are compared."""
    good = {k: np.array(v, float) for k, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {k: (0, k) for k, _ in rows}
    for length in {len(v) for v in good.values()}:
        ids = [k for k, v in good.items() if len(v) == length]
        x = np.stack([good[k] / np.linalg.norm(good[k]) for k in ids])
        link = x @ x.T >= cosine
        np.fill_diagonal(link, False)
        label = np.array(ids)
        for _ in ids:
            label = np.minimum(label, np.where(link, label, 10**9).min(axis=1))
        out |= {k: (int(n), int(m)) for k, n, m in zip(ids, link.sum(1), label)}
    return out


@pytest.mark.parametrize("block", [2048, 32])
def test_vector_links_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(multi_index, "BLOCK_VECTORS", block)
    monkeypatch.setattr(multi_index, "CELL_VECTORS", 20)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(120, 16))
    x = np.concatenate([centres, *(centres[:40] + rng.normal(size=(40, 16)) * s for s in (0.05, 0.1, 0.2)), centres[0] + rng.normal(size=(150, 16)) * 0.15]).astype("float32")
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(900 + k, x[5].tolist()) for k in range(4)]
    rows += [(950, None), (951, [0.0] * 16), (952, [None] + [1.0] * 15), (953, [float("nan")] + [1.0] * 15), (954, [float("inf")] * 16), (955, [1.0, 2.0]), (956, [])]
    rows += [(960, [1.0]), (961, [2.0]), (962, [-3.0]), (963, [2.0, 4.0]), (964, [-1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result = multi_index.linked_vectors(table).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in result)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in result}
    want = brute_vectors(rows, 0.95)
    assert found.keys() == want.keys()
    assert all(found[k][0] <= want[k][0] for k in want)
    assert sum(n for n, _ in found.values()) >= 0.9 * sum(n for n, _ in want.values())
    assert all(found[k] == want[k] for k in want if k >= 950) and found[961] == (1, 960) and found[963] == (1, 955)
    # A pair that the index misses can split a group, but few are missed.
    assert sum(found[k][1] == want[k][1] for k in want) >= 0.9 * len(want)
    assert multi_index.linked_vectors(table.limit(0)).count() == 0


def test_chats_read_back_what_was_written(spark):
    rng = random.Random(9)
    pieces = ["<|end|>", "<|role assistant|>", "<\\|", "<\\\\|x", "\\", "$1", "|>", "<", "hi\n", "é", "### Assistant: </turn>"]
    rows = [(c, t, rng.choice(["user", "assistant", "sys<|end|>"]), "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for c in range(30) for t in range(rng.randint(1, 9))]
    rows += [(90, 0, "assistant", None), (90, 1, None, "x"), (None, 0, "user", "a"), (91, 0, "assistant", "same"), (91, 0, "assistant", "same")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, parts string").repartition(5)
    found = {r["conv_id"]: r for r in chat_parts.formatted_chat_digests(table).collect()}
    chats = {}
    for c, t, role, text in rows:
        chats.setdefault(c, []).append((t, role or "", text or ""))
    assert found.keys() == chats.keys()
    for c, turns in chats.items():
        turns.sort(key=lambda t: t[0])
        loss = "".join(text for _, role, text in turns if role == "assistant")
        r = found[c]
        assert r["n_turns"] == len(turns) and r["loss_chars"] == len(loss)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_parts.formatted_chat_digests(table.limit(0)).count() == 0


def test_typed_parts_become_ordered_placeholders(spark):
    parts = [("text", "See ", None), ("image", None, "s3://b/1.png"), ("text", " and ", None), ("audio", None, "s3://b/2.ogg"), ("document", None, None), (None, "!", None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat_parts.PARTS}")
    chat = chat_parts.format_chats(table).first()
    assert chat["formatted"] == "<|role user|>See <|attached image|> and <|attached audio|><|attached document|>!<|end|><|role assistant|><|end|>"
    assert [tuple(a) for a in chat["attachments"]] == [("image", "s3://b/1.png"), ("audio", "s3://b/2.ogg"), ("document", None)]
    assert chat["attachment_tokens"] == sum(chat_parts.PART_TOKENS.values())


def test_page_languages_use_markup_and_host(spark):
    text = {"en": "the river and the house that they have from this time", "de": "der fluss und das haus auf dem sich die zeit nicht"}
    rows = [(k, f"http://{k % 2}.example.org/", f'<html lang="{("en", "de")[k % 2]}"><script>x</script><p>{text[("en", "de")[k % 2]]}</p>') for k in range(40)]
    rows += [(100, None, None), (101, "http://1.example.org/x", "<p>haus und zeit</p>")]
    found = {r["page_id"]: r["language"] for r in language_evidence.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), ("de", "en")).collect()}
    assert all(found[k] == ("en", "de")[k % 2] for k in range(40)) and found[101] == "de"
