"""The corpus pipeline on small made-up documents, odd rows among them."""

import random

import corpus_pipeline


def test_each_stage_takes_its_own_and_leaves_the_rest(spark, tmp_path):
    draw = random.Random(11)
    # Two made-up languages without a common word.
    sounds = {"aa": ["ba", "do", "ri", "ke", "mu"], "bb": ["xu", "zi", "qo", "ve", "ny"]}
    word = lambda lang: "".join(draw.choice(sounds[lang]) for _ in range(4))
    lines = lambda words, n: "\n".join(" ".join(words[i:i + n]) for i in range(0, len(words), n))
    plain = {i: [word("aa" if i % 2 else "bb") for _ in range(120)] for i in range(40)}
    item = [word("aa") for _ in range(30)]
    repeated = " ".join(word("aa") for _ in range(40))

    texts = {i: lines(w, 3) for i, w in plain.items()}
    texts[40] = lines(plain[7][:60] + ["bababa"] + plain[7][61:], 4)  # broken differently, so that no line repeats
    texts[41] = lines([word("aa") for _ in range(40)] + item[:12] + ["mumumu"] + item[13:], 3)
    texts[42], texts[43], texts[44], texts[45] = None, "", " \n ", "12 34 !"
    texts[1] += "\n" + repeated
    texts[3] += "\n" + repeated
    rows = [(i, t, "aa" if i % 2 else "bb", None, len(t or ""), "x", "y") for i, t in texts.items()]
    rows.append((None, lines([word("aa") for _ in range(90)], 3), None, None, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root string, at string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None), (None, "ba")], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns[:len(docs.columns)] == docs.columns
    kept = {r["doc_id"]: r for r in got.collect()}
    assert set(kept) == set(plain) | {None}
    assert repeated in kept[1]["text"] and repeated not in kept[3]["text"]
    assert all(kept[i]["text"] == texts[i] and kept[i]["root"] == "x" for i in plain if i != 3)
