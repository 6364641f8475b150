"""Vectors, pages, chats and the corpus pipeline."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import chat, pages, vectors


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    rows = np.concatenate([centres[rng.integers(0, 20, 200)] + rng.normal(size=(200, 16)) * 0.2, centres[:3], centres[:3]])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0]), (904, []), (905, [None] * 16)]
    table = spark.createDataFrame([*((i, [float(x) for x in r]) for i, r in enumerate(rows)), *odd],
                                  "vec_id long, embedding array<double>").withColumn("label", F.lit(1))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[r].min() for r in near])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(rows))} | {i: (0, i) for i, _ in odd}
    assert vectors.near_vectors(table.filter("false")).count() == 0


def test_vectors_of_all_groups_meet_once(spark, monkeypatch):
    """Several groups find what a search through all pairs does, and a vector is copied once per group."""
    monkeypatch.setattr(vectors, "GROUP_ROWS", 70)
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(40, 16))[rng.integers(0, 40, 300)] + 0.15 * rng.normal(size=(300, 16))).astype(np.float32).astype(float)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<float>")
    found = sorted(vectors.near_vectors(table).collect())
    assert [r.n_links for r in found] == (near.sum(axis=1) - 1).tolist() and near.sum() > 600
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert [r.component_id for r in found] == reach.argmax(axis=1).tolist()
    monkeypatch.undo()
    assert vectors._groups(600_000) == 10


def test_vectors_of_every_length_link(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [3.0, -2.0, 1.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]),
            (6, [2.0, 4.1]), (7, [-1.0, 2.0]), (8, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7), 8: (0, 8)}


def test_main_text_of_broken_and_odd_pages(spark):
    body = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n line that goes on.<p>Two lines of text.</article><footer>End</footer>"
    rows = [(1, "u", f"<html><head><title>T</title><script>var t='</p>'</script></head><body>{body}"), (2, "u", None), (3, None, ""),
            (4, "u", "<nav><ul><li><a href=x>Only</a></li></ul></nav>"), (1, "u", f"<body>{body}")]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted(
        [(1, "A & B One bold line that goes on. Two lines of text.")] * 2 + [(2, ""), (3, ""), (4, "")])


# Made-up pages that are laid out unlike the training pages, each with its main text.
OTHER_PAGES = [
    ('<html><body><h1>Bread at home</h1><p>Mix flour and water in a bowl.</p><p>Wait for an hour, then bake '
     'it.</p></body></html>',
     'Bread at home Mix flour and water in a bowl. Wait for an hour, then bake it.'),
    ("<body><div class='entry'><h2>On rivers</h2><p>Rivers carry sand to the sea every day.</p><p>Deltas grow "
     "slowly.</p></div><div id='disqus_thread'><p>Great read, thank you for this!</p><p>I disagree with the second "
     'part.</p></div></body>',
     'On rivers Rivers carry sand to the sea every day. Deltas grow slowly.'),
    ("<body><div class='gdpr-bar'><p>We store small files on your device. <a href=x>Fine</a></p></div><article><h1>Night "
     'trains</h1><p>Sleeper trains are coming back to many cities.</p></article></body>',
     'Night trains Sleeper trains are coming back to many cities.'),
    ('<body><main><h1>Garden in May</h1><p>Plant beans once the nights are warm.</p><p>Water them in the '
     "morning.</p></main><section class='responses'><h3>3 replies</h3><p>My beans never come up, what can I do?</p><p>Try "
     'fresh seed next year.</p></section></body>',
     'Garden in May Plant beans once the nights are warm. Water them in the morning.'),
    ("<body><ul><li><a href=/>Start</a><li><a href=/b>Blog</a></ul><div class='zq17'><h1>Prices</h1><p>All prices are in euros"
     ' and include tax.</p><table><tr><td>Small box</td><td>4 euros</td></tr><tr><td>Large box</td><td>9 '
     'euros</td></tr></table></div><footer>Imprint</footer></body>',
     'Prices All prices are in euros and include tax. Small box 4 euros Large box 9 euros'),
    ("<body><div id='x1'><div class='kk'><a href=/>Home</a> <a href=/news>News</a></div><div class='mm'><h1>Bridge "
     'opens</h1><p>The new bridge opened on Monday after two years of work.</p><ul><li>It is 300 metres long.</li><li>It has a'
     " cycle lane.</li></ul></div><div class='rr'><a href=/1>Old bridge closes</a><a href=/2>Ferry "
     'timetable</a></div></div></body>',
     'Bridge opens The new bridge opened on Monday after two years of work. It is 300 metres long. It has a cycle lane.'),
    ('<body><nav><a href=/>Home</a></nav><form><p>Search our site</p></form><footer>All rights reserved.</footer></body>',
     ''),
    ("<body><header><h1>The Daily Owl</h1><a href=/>Home</a></header><div class='story-text'><h2>Storm on the "
     'coast</h2><p>Waves of six metres hit the harbour last night.</p><p>Nobody was hurt, the mayor '
     'said.</p></div><footer><p>The Daily Owl, 12 Main Street.</p></footer></body>',
     'Storm on the coast Waves of six metres hit the harbour last night. Nobody was hurt, the mayor said.'),
    ('<body><h1>Notes on tea</h1><p>Green tea needs cooler water.</p><blockquote><p>Never let it boil, my aunt used to '
     "say.</p></blockquote><p>Black tea does not mind.</p><ol class='commentlist'><li><p>My kettle has a dial for "
     'this!</p></li><li><p>Same here.</p></li></ol></body>',
     'Notes on tea Green tea needs cooler water. Never let it boil, my aunt used to say. Black tea does not mind.'),
    ('<html><body><p>Just one paragraph of text, without any heading at all.</p></body></html>',
     'Just one paragraph of text, without any heading at all.'),
]


def test_main_text_of_hand_written_pages():
    model = pages.train()
    assert [model.main_text(html) for html, _ in OTHER_PAGES] == [text for _, text in OTHER_PAGES]


def test_no_pages(spark):
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_field_learns_labelled_pages():
    import random
    model, rng = pages.train(), random.Random(77)
    hits = 0
    for _ in range(200):
        page = pages.labelled_page(rng, hidden=0)
        want = " ".join(b.text.replace(pages.MAIN, "") for b in pages.leaf_blocks(page) if pages.MAIN in b.text)
        hits += model.main_text(page.replace(pages.MAIN, "")) == want
    assert hits >= 180


def test_chat_round_trip_and_parts(spark):
    # Made-up turns full of strings that look like control marks.
    turns = [(1, 1, "assistant", "a\\l<|end|>\n"), (1, 0, "user", "<|assistant|>x\\b"), (2, 0, None, None), (None, 0, "user", "n"),
             (1, 2, "assistant", "é")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    text = "user\n<|assistant|>x\\b\nassistant\na\\l<|end|>\n\nassistant\né\n"
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest() and got[1].n_turns == 3
    assert got[1].loss_sha256 == hashlib.sha256("a\\l<|end|>\né".encode()).hexdigest() and got[1].loss_chars == 12
    assert got[2].n_turns == 1 and got[None].loss_chars == 0
    parts = spark.sql(f"""SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, from_json('[
        {{"type":"text","text":"see <"}},{{"type":"image","ref":"i.png","width":56,"height":28}},
        {{"type":"document","ref":"d.pdf","pages":2}}]', '{chat.PARTS_TYPE}') AS parts""")
    row = chat.format_turns(parts).first()
    assert row.formatted == "<|user|>see \\l<|image:1|><|document:2|><|end|>\n"
    assert row.attachments == ["i.png", "d.pdf"] and row.attachment_tokens == 2 + 2 * chat.PAGE_TOKENS


def test_pipeline_keeps_clean_documents(spark, words, tmp_path):
    import corpus_pipeline
    item, clean = " ".join(words(30)), [" ".join(words(120)) for _ in range(30)]
    rows = [*((i, t) for i, t in enumerate(clean)), (50, clean[3]), (51, clean[4] + " " + item), (52, "123 456"), (53, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(30))
