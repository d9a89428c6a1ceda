"""Every operator against a plain Python version of the same rule, over tables with odd rows."""

import collections
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm import contamination, exact, language, near, pieces, repeats, resampling, sharding, tokens, warc, words
from tiffin.session import scratch_path

DOCS = "doc_id long, text string, lang string, digest string, path string"
#: Made-up rows: nulls, an empty text, repeated rows and ids, columns named like results.
ODD = [(1, "One two", "en", "x", "p"), (1, "One two", "en", "x", "p"), (None, "one TWO", None, None, None),
       (2, None, "en", None, None), (3, "", None, "y", "q"), (4, "  \t", "fr", "y", "q"), (5, "Ünï " * 3000, "de", "", ""),
       (None, None, None, None, None), (6, "ÜNÏ " * 3000, "de", "", ""), (7, "a b c d e f g h", "en", "z", "z")]


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_counts(text):
    words = words_of(text)
    size = min(5, len(words))
    return collections.Counter(tuple(words[k:k + size]) for k in range(len(words) - size + 1)) if words else {}


def test_token_files_hold_every_text_in_order(spark, documents):
    df, expected = documents
    files = tokens.write_token_files(df, scratch_path(spark, "t"), tokenizer_file("byte_bpe_50k.json"), 2)
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0, []
    for row in sorted(expected, key=lambda r: (r.doc_id, r.text or "")):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        want.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows(tokens.token_digests(tokens.read_token_files(files)), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(want, key=repr)


def test_token_files_take_odd_and_no_rows(spark, table):
    for data in (ODD, []):
        files = tokens.write_token_files(table(DOCS, data), scratch_path(spark, "t"), tokenizer_file("byte_bpe_50k.json"), 2)
        assert tokens.read_token_files(files).count() == len(data)


def test_names_of_special_tokens_become_their_ids():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = ["a <|endoftext|> b", "plain words", "<|endoftext|>", ""]
    whole = Tokenizer.from_str(vocabulary)
    assert tokens.TextEncoder(vocabulary).encode(texts) == [whole.encode(x, add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("kept", [0, 1 << 20])
def test_a_worker_keeps_ids_and_gives_those_of_whole_texts(monkeypatch, kept):
    monkeypatch.setattr(tokens, "KEPT_CHARS", kept)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    whole, chance = Tokenizer.from_str(vocabulary), random.Random(3)
    # Made-up texts, full of places where white space and words meet.
    marks = ["a", "The", "'s", "1", ",", "é", "中", "𝔘", "\n", "\t", "\xa0", "\x1c", "<|endoftext|>", " ", " ", " ", " "]
    for _ in range(50):
        texts = ["", *("".join(chance.choices(marks, k=chance.randint(0, 12))) for _ in range(20))]
        found = tokens.text_encoder(vocabulary).encode(texts)
        assert found == [whole.encode(x, add_special_tokens=False).ids for x in texts]
    assert tokens.text_encoder(vocabulary) is tokens.text_encoder(vocabulary)


def test_known_words_are_not_merged_again_whatever_stands_around_them():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder, text = tokens.TextEncoder(vocabulary), "one two, one."
    encoder.encode(["one, two. one two"])
    encoder.words = None  # merges new words
    assert encoder.encode([text]) == [Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids]


def test_characters_are_letters_digits_or_spaces_where_the_tokenizer_says_so():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = [f"a{chr(k)}a1{chr(k)}1 {chr(k)} '{chr(k)}" for k in range(0x3000)]
    whole = Tokenizer.from_str(vocabulary).encode_batch_fast(texts, add_special_tokens=False)
    assert tokens.TextEncoder(vocabulary).encode(texts) == [found.ids for found in whole]


def test_frames_are_read_one_by_one_and_checked():
    out = io.BytesIO()
    tokens.write_frames(out, [(5, np.arange(9)), (None, np.arange(0)), (7, np.arange(70_000))])
    assert [(k, at, len(ids)) for k, at, ids in tokens.read_frames(out, {7})] == [(7, 9, 70_000)]
    assert [k for k, *_ in tokens.read_frames(out)] == [5, None, 7]
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert plain == np.concatenate([np.arange(9), np.arange(70_000)]).astype("<u4").tobytes()
    broken = bytearray(out.getvalue())
    broken[-21] ^= 1  # a checksum in the seek table
    with pytest.raises(ValueError):
        list(tokens.read_frames(io.BytesIO(broken)))


def copies(data, digest=lambda x: hashlib.sha256(x).hexdigest()):
    groups = collections.defaultdict(list)
    for doc_id, text in data:
        groups[re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")].append(doc_id)
    least = lambda x: (x is not None, x or 0)
    return sorted(((doc_id, max(ids, key=least), len(ids), digest(text.encode()))
                   for text, ids in groups.items() for doc_id in ids), key=repr)


def test_exact_copies(documents):
    df, expected = documents
    found = exact.find_copies(df)
    assert rows(found, "doc_id", "keep_id", "group_size", "digest") == copies((r.doc_id, r.text) for r in expected)
    assert found.where("kept").count() == found.select("digest").distinct().count()


def test_copies_go_whatever_the_other_columns(table):
    docs = table("doc_id long, text string, file string, row long, id long, digest string", [(k, "same", "f", 1, 2, "d") for k in range(3)])
    assert [tuple(r) for r in exact.drop_copies(docs).collect()] == [(2, "same", "f", 1, 2, "d")]


def test_exact_copies_tell_texts_of_one_digest_apart(table):
    found = exact.find_copies(table(DOCS, ODD), digest=lambda text: F.length(text).cast("string"))
    want = copies(((r[0], r[1]) for r in ODD), lambda content: str(len(content.decode())))
    assert rows(found, "doc_id", "keep_id", "group_size", "digest") == want
    assert exact.drop_copies(table(DOCS, ODD)).columns == ["doc_id", "text", "lang", "digest", "path"]
    assert exact.drop_copies(table(DOCS, ODD)).count() == 6
    assert exact.find_copies(table(DOCS, [])).count() == 0


def test_digest_state_resumes(spark, table):
    digests, state, changes = (scratch_path(spark, name) for name in ("d", "s", "c"))
    row = "digest string, id long, file string, row long"
    for batch in ([("a", 1, "f", 0), ("b", 2, "f", 1)], [("a", 9, "g", 0)], [("a", 3, "h", 0)]):
        table(row, batch).write.mode("append").parquet(digests)
        exact.fold_digests(spark, digests, state, changes)
    assert rows(exact.current_state(spark, changes).select("digest", "keep.id", "seen"), "digest", "id", "seen") == [("a", 9, 3), ("b", 2, 1)]


def test_archives_round_trip(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    df = df.unionByName(df.where("page_id % 7 = 0").withColumn("page_id", F.col("page_id") + 10_000))
    pages = [(r.page_id, (r.html or "").encode()) for r in df.collect()]
    last = {html: max(page for page, other in pages if other == html) for _, html in pages}
    want = []
    for page, html in pages:
        revisit = len(html) >= 1000 and last[html] != page
        want.append((page, len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None))
    found = warc.read_archives(warc.write_archives(warc.mark_revisits(df), scratch_path(spark, "w")))
    assert rows(found, "page_id", "payload_bytes", "payload_digest", "kind", "refers_to") == sorted(want, key=repr)


def test_archives_take_odd_and_no_rows(spark, table):
    long = "<p>" + "x" * 2000
    for data in ([(None, None, None), (None, None, long), (1, "a b\nc", long), (1, "a b\nc", long)], []):
        pages = table("page_id long, url string, html string", data)
        found = warc.read_archives(warc.write_archives(warc.mark_revisits(pages), scratch_path(spark, "w"))).collect()
        assert len(found) == len(data)
        assert sum(r.kind == "revisit" for r in found) == (1 if data else 0)


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_are_salvaged(packed):
    records = [warc.record_bytes({"WARC-Type": "response", "N": str(k)}, bytes([k]) * (50 + 3000 * k)) for k in range(9)]
    if not packed:
        records = [zlib.decompress(r, 31) for r in records]
    starts = np.cumsum([0, *map(len, records)])
    data = bytearray(b"".join(records))
    data[starts[2] + len(records[2]) // 2] ^= 0xFF  # deliberate damage
    data[starts[5]:starts[5] + 3] = b"???"
    data = data[:-5]
    found = list(warc.salvage(io.BytesIO(data)))
    assert [int(x.headers["n"]) for x in found if isinstance(x, warc.Record)] == [0, 1, 3, 4, 6, 7]
    gaps = [(x.start, x.end) for x in found if isinstance(x, warc.Gap)]
    assert gaps == [(starts[2], starts[3]), (starts[5], starts[6]), (starts[8], len(data))]


class _CountedReads(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def test_false_lengths_cost_no_reading():
    # Deliberately false lengths, each within the file or beyond its end.
    record = zlib.decompress(warc.record_bytes({"WARC-Type": "response"}, b"x" * 100), 31)
    false = [record.replace(b"Content-Length: 100", b"Content-Length: %d" % size) for size in (30 << 20, 35 << 20, 1 << 40)]
    filler = b"." * (40 << 20)
    source = _CountedReads(b"".join([*false, record, filler]))
    found = warc.salvage(source)
    assert isinstance(next(found), warc.Gap) and next(found).block == b"x" * 100
    assert source.taken < 4 << 20


def test_small_pages_are_spread(spark):
    pages = spark.range(4000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit("<p>").alias("html"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        marked = warc.mark_revisits(pages)
        sizes = [r["count"] for r in marked.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_languages_of_texts_not_learned_from(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), model).where("length(text) > 50")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = language.identify_languages(table(DOCS, ODD), model)
    assert {r.lang_pred for r in odd.where("text IS NULL OR trim(text) < 'A'").collect()} == {"und"}
    assert odd.where("score BETWEEN 0 AND 1").count() == len(ODD)
    untrained = language.train_language_model(table(DOCS, []))
    assert {r.lang_pred for r in language.identify_languages(table(DOCS, ODD), untrained).collect()} == {"und"}
    assert model.predict("½ ² ① Ⅷ 5") == ("und", 0.0)


def test_texts_of_other_languages_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumns(
        {"lang_pred": F.lit("x"), "score": F.lit(0), "_note": F.lit(None)})
    model = language.train_language_model(docs)
    first = model.languages[0]
    only = language.keep_languages(docs, model, [first])
    assert only.columns == docs.columns and 0 < only.count() < 0.7 * docs.count()
    assert only.where(F.col("lang") == first).count() > 0.9 * only.count()
    assert only.count() < language.keep_languages(docs, model).count() <= docs.count()
    assert language.keep_languages(docs, model, least_score=1.1).count() == 0


def test_contained_items(spark, data_root, documents):
    df, expected = documents
    items = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    of_items = {r.item_id: set(shingle_counts(r.text)) for r in items.collect() if len(words_of(r.text)) >= 5}
    by_doc = collections.defaultdict(set)
    for r in expected:
        if r.doc_id is not None and len(words_of(r.text)) >= 5:
            by_doc[r.doc_id] |= set(shingle_counts(r.text))
    want = {(d, i) for d, has in by_doc.items() for i, of in of_items.items() if len(of & has) >= 0.8 * len(of) - 1e-9}
    found = contamination.find_contained_items(df, items)
    assert want and set(rows(found, "doc_id", "item_id")) == {x for x in want}


def test_words_of_all_scripts():
    same = [("“One”\u00a0two—three…", "one two three"), ("今日は、良い天気", "今 日 は 良 い 天 気"), ("ที่นี่", "ที่ นี่"), ("漢abc字", "漢 abc 字"),
            ("\U00020000\U00020001", "\U00020000 \U00020001"), ("€5 Ünï हिन्दी", "5 ünï हिन्दी")]
    for text, spaced in same:
        found = words.folded_words(text)
        assert found.tolist() == [words.folded_words(x)[0] for x in spaced.split()]
    assert len(words.folded_words("が" * 300_000)) == 300_000


def test_contained_items_without_spaces(table):
    item = "水は百度で沸騰します"  # made up
    docs = table(DOCS, [(1, f"問題：{item}。答えは次の頁。", "ja", "", ""), (2, "水は零度で凍ります。", "ja", "", "")])
    found = contamination.find_contained_items(docs, table("item_id long, text string", [(7, item)]))
    assert rows(found, "doc_id", "item_id") == [(1, 7)]


def test_contained_items_under_five_words(table):
    texts = {1: "the cat sat", 2: "The cat, sat down on the mat today", 3: "cat the sat", 4: "", 5: None, 6: "mat"}
    items = table("item_id long, text string", [(1, "cat"), (2, "the cat"), (3, "the cat sat"), (4, "on the mat today"), (5, ""), (6, "!")])
    found = contamination.find_contained_items(table("doc_id long, text string", list(texts.items())), items)
    assert rows(found, "doc_id", "item_id") == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (2, 4), (3, 1)]


def test_a_phrase_of_all_items_and_documents_finds_no_candidates(table):
    phrase = "answer the following question with care"
    items = table("item_id long, text string", [(k, f"{phrase} {' '.join(f'w{k}x{j}' for j in range(30))}") for k in range(40)])
    docs = table("doc_id long, text string", [(k, f"{phrase} d{k} " + (f"{' '.join(f'w{k}x{j}' for j in range(30))}" if k < 3 else "")) for k in range(200)])
    shingles = contamination.item_shingles(items)
    present = docs.select(F.col("doc_id"), F.explode(F.array([F.lit(int(x)) for x in words.runs(words.folded_words(phrase), 5).view(np.int64)])).alias("hash"))
    assert contamination.sketches(shingles, present, 0.8).isEmpty()
    assert rows(contamination.find_contained_items(docs, items), "doc_id", "item_id") == [(k, k) for k in range(3)]


def test_contained_items_far_apart_in_a_long_text(table):
    words = [f"w{k}" for k in range(60)]
    filler = " ".join(f"f{k}" for k in range(30_000))
    doc = f"{' '.join(words[:30])} {filler} {' '.join(words[29 - 3:])}".upper()
    items = table("item_id long, text string", [(1, " ".join(words)), (2, "not there"), (None, "a b c d e f"), (3, None)])
    docs = table(DOCS, [(9, doc, "", "", ""), *ODD])
    assert rows(contamination.find_contained_items(docs, items), "doc_id", "item_id") == [(9, 1)]
    assert contamination.drop_contaminated(docs, items).count() == len(ODD)
    assert contamination.find_contained_items(docs, items.limit(0)).count() == 0
    assert contamination.find_contained_items(docs.limit(0), items).count() == 0


def test_shards_fit_and_only_full_ones_split(documents):
    df, expected = documents
    limit = 60_000
    found = sharding.assign_shards(df, limit).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in expected)
    sizes = collections.Counter()
    for r in found:
        sizes[r.shard] += r.doc_bytes
    assert all(size <= limit for size in sizes.values())
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    for shard in sizes:  # shards tile the hashes, and what lies below a shard's parent wouldn't fit
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        assert sum(size for other, size in sizes.items() if other.startswith(shard[:-1])) > limit


def test_shards_of_odd_rows(table):
    found = sharding.assign_shards(table(DOCS, ODD + [(8, "copy", "", "", "")] * 50), 40).collect()
    assert len(found) == len(ODD) + 50
    sizes = collections.defaultdict(list)
    for r in found:
        sizes[r.shard].append(r.doc_bytes)
    assert all(sum(x) <= 40 or len(x) == 1 for x in sizes.values())
    assert sharding.assign_shards(table(DOCS, []), 40).count() == 0


def test_written_shards_hold_every_text(spark, documents, table):
    equal = [(8, "copy", "", "", "")] * 50
    for df, limit in ((documents[0], 60_000), (documents[0], 1 << 30), (table(DOCS, ODD + equal), 40), (table(DOCS, []), 40)):
        folder = scratch_path(spark, "shards")
        found = sharding.write_shards(df, folder, limit).collect()
        texts = df.select("doc_id", "text").collect()
        if texts:
            written = spark.read.parquet(folder).select("doc_id", "text").collect()
            assert collections.Counter(map(tuple, written)) == collections.Counter(map(tuple, texts))
        assert collections.Counter(r.doc_id for r in found) == collections.Counter(r.doc_id for r in texts)
        sizes, rows_in, files = collections.Counter(), collections.Counter(), collections.defaultdict(set)
        for r in found:
            sizes[r.shard] += r.doc_bytes
            rows_in[r.shard] += 1
            files[r.shard].add(r.path)
        assert all(sizes[s] <= limit or rows_in[s] == 1 for s in sizes)
        assert all(r.shard_bytes == sizes[r.shard] for r in found) and all(len(x) == 1 for x in files.values())


def test_pieces(spark, documents, table):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    df, expected = documents
    found = {r.doc_id: r.pieces for r in pieces.encode_pieces(df, model, dropout=0).collect()}
    assert all(found[r.doc_id] == library.encode(r.text or "") for r in expected if collections.Counter(x.doc_id for x in expected)[r.doc_id] == 1)
    odd = pieces.round_trip(table(DOCS, ODD), model, 0.3, 1)
    assert odd.count() == odd.where("lossless").count() == len(ODD)
    assert pieces.round_trip(table(DOCS, []), model, 0.3, 1).count() == 0
    decoded = pieces.decode_pieces(pieces.encode_pieces(df, model, 0.5, 3), model)
    assert rows(decoded, "doc_id", "text") == sorted(((r.doc_id, r.text or "") for r in expected), key=repr)


def test_merge_dropout_is_keyed():
    model = open(tokenizer_file("piece_bpe_32k.model"), "rb").read()
    text = "the same words again and again, " * 40 + "x" * 300 + " ▁ <s>\x00é日本 \n\n  "
    one, two = (pieces.PieceCodec(model, 0.2, seed) for seed in (1, 2))
    assert one.encode(text, 5).tolist() == one.encode(text, 5).tolist()
    assert len({tuple(x) for x in (one.encode(text, 5), one.encode(text, 6), two.encode(text, 5))}) == 3
    assert one.decode(one.encode(text, 5)) == two.decode(two.encode(text, 5)) == text
    assert len(pieces.PieceCodec(model, 1.0).encode("word")) == 5


def near_classes(data):
    texts = sorted({tuple(words_of(text)) for _, text in data if words_of(text)})
    counts, parent = [shingle_counts(" ".join(x)) for x in texts], list(range(len(texts)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    having = collections.defaultdict(set)
    for k, count in enumerate(counts):
        for shingle in count:
            having[shingle].add(k)
    for k, a in enumerate(counts):
        for other in {x for s in a for x in having[s] if x < k}:
            b = counts[other]
            total = sum(1 / sum(max(a.get(y, 0) / a[x], b.get(y, 0) / b[x]) for y in a.keys() | b.keys()) for x in a.keys() & b.keys()) \
                if len(a.keys() & b.keys()) > 0.6 * len(a.keys() | b.keys()) else 0
            if total >= 0.8:
                parent[top(k)] = top(other)
    classes, at = collections.defaultdict(set), {x: k for k, x in enumerate(texts)}
    for doc_id, text in data:
        classes[top(at[tuple(words_of(text))]) if words_of(text) else ("none", doc_id)].add(doc_id)
    return {frozenset(x) for x in classes.values()}


def test_near_duplicates(table):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    data = []
    for group in range(12):  # made-up bases, each with copies that differ from it in more and more words
        base = [word() for _ in range(150)]
        for edits in range(0, 9 * (group % 3 + 1)):
            copy = list(base)
            for _ in range(edits // 2):
                copy[draw.randrange(len(copy))] = word()
            data.append((len(data) * 3, " ".join(copy)))
    data += [(10_001, "short text"), (10_002, "Short, text!"), (10_003, ""), (10_004, None), (10_005, "...")]
    found = collections.defaultdict(set)
    for r in near.find_near_duplicates(table("doc_id long, text string", data)).collect():
        found[r.class_id].add(r.doc_id)
        assert r.class_size >= 1
    assert {frozenset(x) for x in found.values()} == near_classes(data)
    assert all(min(x) == k for k, x in found.items())


def test_similar_texts_of_unlike_signatures_are_linked(table):
    draw = random.Random(7670)  # the signatures of the first two texts agree in 86 of 128 slots only
    word = lambda: f"w{draw.randrange(10**6)}"
    base = [word() for _ in range(200)]

    def edited(words, places):
        return [word() if k in places else x for k, x in enumerate(words)]

    first, center = edited(base, (20, 60, 100, 140)), edited(base, (180,))
    texts = [" ".join(x) for x in (first, base, center, *(edited(center, (k,)) for k in (185, 190, 195)))]
    alike = [near.probability_jaccard(near.weighted_shingles(texts[0]), near.weighted_shingles(x)) >= 0.8 for x in texts[1:]]
    assert alike == [True, False, False, False, False]  # one link only, and not to the central text
    found = near.find_near_duplicates(table("doc_id long, text string", list(enumerate(texts))))
    assert rows(found, "doc_id", "class_id") == [(k, 0) for k in range(6)]


def test_one_unlike_text_costs_little(spark):
    members = spark.range(20_000).selectExpr("id", "1L AS band", "0L AS center", "500L AS size")
    linked = spark.range(2, 20_000).selectExpr("id AS a", "0L AS b")
    assert near.comparison_groups(members, linked).count() < 1.1 * 20_000
    # Where none is like the central text, every pair meets in one group, from one side.
    few = members.where("id <= 3000")
    groups = near.comparison_groups(few, linked.limit(0)).cache()
    asks, listed = groups.where("asks").select("block", "asker", F.col("id").alias("a")), groups.where("listed").select("block", "asker", "id")
    assert asks.join(listed, ["block", "asker"]).where("id < a").count() == 3000 * 2999 // 2
    groups.unpersist()


def test_one_row_of_each_class_stays(table):
    text = " ".join(f"word{k}" for k in range(30))
    data = [(None, text), (4, text), (4, text), (9, text), (None, "alone"), (None, ""), (7, "")]
    kept = near.drop_near_duplicates(table("doc_id long, text string", data)).collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(4, text), (None, "alone"), (None, ""), (7, "")])


def test_near_duplicates_of_odd_rows(table):
    assert near.find_near_duplicates(table(DOCS, ODD)).count() == len(ODD)
    kept = near.drop_near_duplicates(table(DOCS, ODD))
    assert kept.columns == [x.split()[0] for x in DOCS.split(", ")]
    assert {5} == {r.doc_id for r in kept.where("length(text) > 100").collect()}
    assert near.find_near_duplicates(table(DOCS, [])).count() == 0


def test_signatures_estimate_the_exact_similarity():
    draw = np.random.default_rng(3)
    both = draw.integers(1, 1 << 62, 400).astype(np.uint64)
    a, b = (np.sort(both[:300]), draw.integers(1, 9, 300)), (np.sort(both[60:]), draw.integers(1, 9, 340))
    exactly = near.probability_jaccard(a, b)
    shared = set(a[0]) & set(b[0])
    x, y = dict(zip(*a, strict=True)), dict(zip(*b, strict=True))
    assert exactly == pytest.approx(sum(1 / sum(max(x.get(k, 0) / x[s], y.get(k, 0) / y[s]) for k in x.keys() | y.keys()) for s in shared))
    agree = []
    for salt in range(1, 60):
        s = near.signatures(np.concatenate([a[0], b[0]]) * np.uint64(2 * salt + 1), np.concatenate([a[1], b[1]]), np.repeat([0, 1], [300, 340]), 2)
        agree.append((s[0] == s[1]).mean())
    assert np.mean(agree) == pytest.approx(exactly, abs=0.03)


def test_resampling_prefers_texts_like_the_target(spark, data_root, table):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    learned, held_out = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    found = resampling.resample_like_labelled(docs, learned).join(held_out, "doc_id")
    share = dict(found.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect())
    assert share[1] > 0.93 and share[0] < 0.2
    odd = resampling.resample_like_labelled(table(DOCS, ODD), labels)
    assert odd.count() == len(ODD) and odd.where("selected AND log_weight IS NULL").count() == 0
    assert resampling.resample_like_labelled(table(DOCS, []), labels.limit(0)).count() == 0


def test_weights_are_ratios_of_the_models(table):
    ratios = np.random.default_rng(2).normal(size=resampling.BUCKETS)
    texts = [" ".join(f"w{k * j}" for j in range(k % 90 + 1)) for k in range(2000)]
    found = resampling.weigh(table("doc_id long, text string", list(enumerate(texts))), ratios).collect()
    assert all(r.log_weight == pytest.approx(ratios[resampling.features(texts[r.doc_id])].sum()) for r in found)
    noise = [r.draw - r.log_weight for r in found]  # standard Gumbel
    assert np.mean(noise) == pytest.approx(0.577, abs=0.12) and np.std(noise) == pytest.approx(1.283, abs=0.15)


def test_kth_largest(table):
    values = [random.Random(k).choice([k / 7, 3.0, -1e9]) for k in range(400)] + [None] * 5
    df = table("draw double", [(x,) for x in values])
    ranked = sorted((x for x in values if x is not None), reverse=True)
    assert [resampling.kth_largest(df, "draw", k) for k in (1, 57, 200, 400, 999)] == [ranked[k - 1] for k in (1, 57, 200, 400, 400)]


def without_repeats(data, length):
    least = lambda x: (x is not None, x or 0)
    words = [(doc_id, (text or "").encode().split()) for doc_id, text in data]
    first = {}
    for doc_id, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(first.get(key, doc_id), doc_id, key=least)
    out = []
    for doc_id, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if least(first[tuple(w[k:k + length])]) < least(doc_id) for j in range(length)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=repr)


def test_repeated_passages(documents, table):
    df, expected = documents
    found = rows(repeats.remove_repeats(df), "doc_id", "n_words", "n_removed", "kept")
    assert found == without_repeats([(r.doc_id, r.text) for r in expected], 50)
    assert sum(r[2] for r in found) > 0
    hot = [(k, f"{k} {'a b c d ' * 30} {k % 7} " + " ".join(str(k // 9 + j) for j in range(80))) for k in range(300)]
    data = [(r[0], r[1]) for r in ODD] + hot
    for length in (50, 3):
        assert rows(repeats.remove_repeats(table("doc_id long, text string", data), length), "doc_id", "n_words", "n_removed", "kept") == without_repeats(data, length)
    assert repeats.remove_repeats(table(DOCS, [])).count() == 0
