"""Each operator on small tables with nulls, empty texts, ties and repeats.

All texts, labels, pages and chat turns here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import (chat, contamination, html, html_blocks, jaccard, licenses, packing, quality, repetition,
                       token_files, toxicity)

DOCUMENTS = "doc_id long, text string, score double, id string"


def documents(spark, texts, first=0):
    """Rows with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(first + k, t, 0.5, "x") for k, t in enumerate(texts)], DOCUMENTS).repartition(3)


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


@pytest.mark.parametrize("block", [jaccard.BLOCK_SHINGLES, 150])
def test_similarity_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    draw, texts = random.Random(4), [None, "", " \n", "One", "one", "a b", "a b c", "A B C"]
    for n in (8, 11, 12, 20, 45, 90, 300):
        base = prose(n, n).split()
        for _ in range(6):
            changed = list(base)
            for _ in range(draw.randint(0, max(1, n // 40))):
                changed[draw.randrange(n)] = prose(draw.random(), 1)
            texts.append(" ".join(changed[draw.randint(0, 1):]))
    frame = documents(spark, texts)
    for percent, size in ((90, 3), (80, 5)):
        sets = []
        for text in texts:
            words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
        group = list(range(len(sets)))
        for a in range(len(sets)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    old, new = sorted((group[a], group[b]), reverse=True)
                    group = [new if g == old else g for g in group]
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.group_similar(frame, percent, size).collect()}
        assert got == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_contamination_equals_looking_up_every_window(spark):
    items = {1: prose(1, 25), 2: prose(2, 6), 3: None, 4: "", 10: prose(1, 25)}
    a, b = prose(1, 25).split(), prose(2, 6)
    texts = [None, "", prose(9), f"{prose(8)} {' '.join(a[3:15]).upper()}, {prose(7)}", " ".join(a[:9]), f"{b} {b}", "É " + b]
    texts.append(texts[3])
    frame = documents(spark, texts)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination.find_contamination(frame, benchmark).collect()}
    assert {k: v[1:] for k, v in got.items()} == {0: (0, []), 1: (0, []), 2: (0, []), 3: (12, ["1", "10"]), 4: (0, []),
                                                  5: (12, ["2"]), 6: (6, ["2"]), 7: (12, ["1", "10"])}
    assert got[3][0] == 132 and got[6][0] == 7
    assert {r["doc_id"] for r in contamination.clean_documents(frame, benchmark).collect()} == {0, 1, 2, 4}


def test_chat_turns_survive_the_template(spark):
    awkward = [("user", r"\### Assistant: </turn> ok"), ("assistant", "####</turn>\n\\"), ("a:\nb", "<"), ("", ""), (None, None)]
    formatted, spans = chat.format_turns(awkward)
    assert chat.read_turns(formatted) == [(r or "", t or "") for r, t in awkward]
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == ["####</turn>\n\\"]


def test_reply_trees_give_every_path_best_first(spark):
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 0.0), (5, 3, 0.0), (6, 5, 0.0), (9, 77, 1.0)]
    messages = spark.createDataFrame([(m, p, "user", f"t{m}", s) for m, p, s in rows],
                                     "message long, parent long, role string, text string, score double")
    paths = {r["leaf"]: ([t["message"] for t in r["turns"]], r["rank"]) for r in chat.reply_paths(messages).collect()}
    assert paths == {4: ([1, 2, 4], 2), 6: ([1, 3, 5, 6], 1), 9: ([9], 1)}
    assert {r["leaf"] for r in chat.reply_paths(messages, branches=1).collect()} == {6, 9}
    circle = messages.withColumn("parent", F.when(F.col("message") == 1, 6).otherwise(F.col("parent")))
    with pytest.raises(ValueError):
        chat.reply_paths(circle).collect()


def test_misspelt_notices_are_found():
    found = licenses.scan("Intro.\nLicenced under teh Apache License, Version 2.0")
    assert found["labels"] == "apache" and found["first_word"] == 4 and found["n_base"] == 1
    found = licenses.scan("x released undr the MIT licence")
    assert (found["n_base"], found["labels"], found["notices"][0]["first_word"]) == (0, "mit", 1)
    assert licenses.scan(None)["labels"] == licenses.scan("the mit of license")["labels"] == ""


def test_repetition_counts():
    found = repetition.measure("a b c\na b c\n\nx # y")
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (9, 9, 1, 1, 6)
    assert found["line_share"] == pytest.approx(3 / 9)
    assert repetition.measure(None)["n_words"] == repetition.measure("")["n_words"] == 0


def test_token_ids_round_trip(spark, tokenizer_path, tmp_path):
    draw = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "the", "'s", "é", "🙂", ".", "<|endoftext|>", "\u3000", "1"]
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 15))) for _ in range(300)), prose(1, 3000)]
    texts += ["a  <|endoftext|>", "<|endoftext|><|endoftext|> \n b  c", "<|endoftext| >"]
    library = Tokenizer.from_file(tokenizer_path)
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    files = token_files.write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path)
    rows = sorted(token_files.read_token_files(spark, files).collect())
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    packed = sorted(packing.pack_documents(documents(spark, texts), tokenizer_path, 64).collect())
    assert b"".join(r["ids"] for r in packed) == b"".join(np.array(w, "<u4").tobytes() for w in want)
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.setdefault(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 64


def test_words_of_any_width_round_trip():
    draw = np.random.default_rng(0)
    values = draw.integers(0, 2 ** 63, 500, dtype=np.uint64) >> draw.integers(0, 63, 500).astype(np.uint64)
    assert (token_files.unpack_block(token_files.pack_block(values.copy())) == values).all()
    assert len(token_files.unpack_block(token_files.pack_block(values[:0]))) == 0


def test_classifiers_learn_from_labels(spark):
    texts = [f"{prose(k, 40)} {'blockhead' if k % 4 == 0 else ''}" if k % 5 else f"#$% {prose(k, 20)} #$% ### " * 3 for k in range(600)]
    frame = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 5 > 0), int(k % 4 == 0 and k % 5 > 0)) for k in range(600)] + [(3, None, None)],
                                   "doc_id long, quality int, toxic int")
    held = [k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0]
    toxic = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()}
    assert np.mean([(toxic[k] >= 0.5) == (k % 4 == 0 and k % 5 > 0) for k in held]) > 0.95
    good = {r["doc_id"]: r["score"] for r in quality.score_quality(frame, quality.fit_quality(frame, labels)).collect()}
    assert np.mean([(good[k] >= 0.3) == (k % 5 > 0) for k in held]) > 0.95
    assert all(0 <= s <= 1 for s in (*toxic.values(), *good.values())) and len(toxic) == len(good) == 602


def test_share_of_good_texts_is_estimated_without_bad_labels():
    texts = [prose(k, 60) if k % 10 < 7 else f"#$% {prose(k, 20)} #$% ### " * 3 for k in range(1500)]
    found = np.stack([quality.form_features(t) for t in texts])
    good = np.stack([quality.form_features(prose(k, 60)) for k in range(2000, 2800)])
    assert quality.estimate_prior(good, found) == pytest.approx(0.7, abs=0.06)


def test_blocks_of_awkward_pages():
    assert html_blocks.page_blocks(None) == html_blocks.page_blocks("") == []
    for page, texts in (
            ('<div class="a">x &amp; <b>y</b>z<br>two<script>var a="</p>"</script></div><p>open', ["x & yz", "two", "open"]),
            ("<p title=it's>Hello, I don't know</p>", ["Hello, I don't know"]),
            ("<p>A<img src='a>b'>B <picture><source><img></picture>C</p>", ["AB C"]),
            ('<p class = "a>b" data-x=">">one</p><p class="never closed>two', ["one", "two"])):
        assert [b.text for b in html_blocks.page_blocks(page)] == texts


@pytest.fixture(scope="module")
def labeller():
    return html.trained_labeller()


def test_main_text_of_unseen_layouts(labeller):
    made = [html.made_page(seed) for seed in range(5000, 5100)]
    right = np.concatenate(labeller.label([blocks for blocks, _ in made])) == np.concatenate([own for _, own in made])
    assert right.mean() > 0.97


def test_whole_pages_give_their_articles(spark, labeller):
    story = "The river rose during the night and the old bridge was closed to all traffic until the morning. "
    article = f"<h1>Flood closes bridge</h1><p>{story * 4}</p><ul><li>Two roads</li></ul><p>{story * 2} &copy; me</p>"
    want = " ".join(["Flood closes bridge", *(story * 4).split(), "Two roads", *(story * 2).split(), "\u00a9 me"])
    pages = [
        f"<nav><a href=/>Home</a></nav><article>{article}</article><footer>Copyright 2020 All rights reserved</footer>",
        f'<div class="zorp"><div class="quux">{article}</div><div class="blarg">Copyright 2020 All rights reserved</div></div>',
        f'<div class="post-content">{article}</div><div id="comments"><article><p>{story}</p></article></div>', None, ""]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    got = {r["page_id"]: r["text"] for r in html.extract_text(frame, labeller).collect()}
    assert got == {0: want, 1: want, 2: want, 3: "", 4: ""}
    assert html.extract_text(frame.limit(0), labeller).count() == 0


def test_extra_columns_may_have_any_name(spark):
    names = ["hit_id", "hit_hash", "kept_id", "kept_hash", "row", "own", "text_hash", "component"]
    frame = spark.createDataFrame([(1, prose(1), *names), (2, prose(1), *names), (3, prose(2), *names), (None, None, *names)],
                                  "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([(1, prose(2))], "item_id long, text string")
    for kept, ids in ((jaccard.one_of_each_group(frame), {1, 3, None}), (contamination.clean_documents(frame, benchmark), {1, 2, None})):
        assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == ids


def test_texts_are_shuffled_again_only_for_repeated_rows(spark, capsys):
    frame = documents(spark, [prose(1), prose(1), prose(2)])
    for rows, shuffled in ((frame, False), (frame.union(frame), True)):
        kept = jaccard.one_of_each_group(rows)
        kept.explain()
        assert ("Aggregate" in capsys.readouterr().out) == shuffled
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_empty_tables(spark, tokenizer_path, tmp_path):
    none = spark.createDataFrame([], DOCUMENTS)
    assert jaccard.group_similar(none, 90, 3).count() == 0
    assert packing.pack_documents(none, tokenizer_path).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(none, str(tmp_path), tokenizer_path)).count() == 0
    assert contamination.find_contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
