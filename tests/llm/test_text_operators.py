"""Language identification, decontamination, packing, secrets, chat turns, scoring and archives."""

from __future__ import annotations

import base64
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from punchcard.llm import chat_format, decontaminate, language, packing, scoring, secret_scan, warc
from punchcard.llm.tokens import TokenIds

TEXTS = "doc_id long, text string, item_id string"


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count() > 0
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (None, "123 %", "")], TEXTS)
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, None).collect()} == {("und", 0.0)}


def test_rows_without_an_id_are_kept_or_dropped_by_their_own_text(spark):
    rows = [(None, "The cat sat on the mat", "en"), (None, "123 %", "en"), (None, None, "en"), (4, "A dog ran home", "en"), (4, "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.with_known_language(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[3]}


def test_items_are_found_with_a_quarter_of_their_words_replaced(spark):
    rng = random.Random(2)
    item = [f"b{n}" for n in range(16)]
    rows = [(0, None, ""), (1, "", ""), (2, " ".join(item), ""), (3, " ".join(f"o{n}" for n in range(60)), ""), (4, " ".join(item[:8]), "")]
    for i in range(10, 40):
        words = list(item)
        for k in rng.sample(range(16), 4):
            words[k] = "other"
        rows.append((i, "Before, " + " ".join(words).upper() + ". after", ""))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "not there")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.similarity) for r in decontaminate.contaminated_documents(spark.createDataFrame(rows, TEXTS), benchmark).collect()}
    assert found == {2: (7, 1.0)} | {i: (7, 0.75) for i in range(10, 40)}


def test_items_are_found_with_words_inserted_or_left_out_and_short_ones_word_for_word(spark):
    item = [f"b{n}" for n in range(20)]
    other = [f"o{n}" for n in range(50)]
    texts = {1: other + item[:10] + ["more"] + item[10:] + other, 2: other + item[:9] + item[10:], 3: item[:10] + other + item[10:]}
    texts |= {4: [*other, "Five,", "words", "make", "this", "item!"], 5: ["five", "words", "make", "an", "item"], 6: ["one", "solo."], 7: other * 300}
    texts |= {10 + k: other[:k] + item[:k] + ["x", "y"][: 2 if 7 < k < 13 else 1] + item[k:] for k in range(3, 18)}
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(None, "solo", "x"), (None, "clean", "x"), (None, None, "x"), (None, " ".join(item), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_a string")
    items = [(1, " ".join(item)), (2, "five words make this item"), (3, "Solo"), (4, "..."), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (6, 3), (None, 3), (None, 1)} | {(10 + k, 1) for k in range(3, 18)}
    kept = decontaminate.without_benchmark_items(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[0] in (3, 5, 7) or r[1] in ("clean", None)), key=str)
    for a, b in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert decontaminate.contaminated_documents(a, b).count() == 0


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = [None, "", "It's ÉTÉ, 42nd—<|endoftext|> a''s", "one two three " * 40, "same", "same"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], TEXTS).coalesce(1)
    pieces = packing.pack_documents(docs, path, 50).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces.ids[pieces.doc_id == i]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert ((placed.cumsum() - pieces.length).sort_index() == pieces.offset.sort_index()).all()
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 50)


def test_long_columns_are_tokenized_in_a_few_times_their_size():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["", *["one two three " * 2000] * 300, " \n", "It's 42 " * 200_000, "", ""]
    column, tokens = pa.array(texts), TokenIds(path)
    tracemalloc.start()
    found = tokens.column(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * column.nbytes
    whole = {t: tokens.whole(t) for t in set(texts)}
    assert len(found) == len(texts) and all(ids.tolist() == whole[t] for ids, t in zip(found, texts, strict=True))


def test_packed_pieces_come_in_batches_of_bounded_size():
    packer = packing.Packer(4096, 0)
    for doc_id in range(3000):
        packer.add(doc_id, np.full(doc_id, doc_id, np.uint32))
    batches = [b.to_pydict() for b in packer.packed(last=True)]
    assert max(sum(b["length"]) for b in batches) < packing.BATCH_TOKENS + 4096
    assert sorted(i for b in batches for i in b["doc_id"]) == list(range(1, 3000))
    assert not set(batches[0]["sequence_id"]) & set(batches[1]["sequence_id"])


def test_bin_completion_beats_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3]
    assert sorted(sum(packing.complete_bins(lengths, 10), [])) == sorted(lengths)
    assert len(packing.complete_bins(lengths, 10)) == 3


def test_encoded_keys_are_confirmed_by_their_structure():
    # Made up for the test: the right nesting around meaningless numbers.
    der = b"\x30\x20\x02\x01\x00\x02\x1b" + bytes(range(1, 28))
    ssh = b"\x00\x00\x00\x07ssh-rsa\x00\x00\x00\x10" + bytes(16)
    header = base64.urlsafe_b64encode(b'{"alg":"none","typ":"JWT"}').decode().rstrip("=")
    noise = base64.b64encode(b"\x30\x21" + der[2:]).decode()
    cases = {
        base64.b64encode(der).decode(): "der_key",
        base64.b64encode(ssh).decode(): "ssh_key",
        f"{header}.e30.c2ln": "signed_token",
    }
    for secret, kind in cases.items():
        assert (kind, 3, 3 + len(secret)) in secret_scan.secrets(f"é: {secret}")
    assert secret_scan.secrets(noise) == []
    nested = base64.urlsafe_b64encode(b'{"alg":' + b"[" * 200_000).decode().rstrip("=")
    assert [k for k, *_ in secret_scan.secrets(f"{nested}.e30.c2ln") if k == "signed_token"] == []
    assert [k for k, *_ in secret_scan.secrets("API_key = 'abc123' token=ab AKIA" + "A" * 16)] == ["assign", "access"]


def test_wrapped_keys_are_found_whole():
    # Made up for the test: the right nesting around meaningless numbers.
    def field(data):
        return len(data).to_bytes(4) + data

    numbers = random.Random(3).randbytes(600)
    rsa = b"\x30\x82\x02\x5f\x02\x01\x00\x02\x82\x02\x58" + numbers
    curve = b"\x30\x77\x02\x01\x01\x04\x20" + numbers[:32] + b"\xa0\x0a\x06\x08" + numbers[:8] + b"\xa1\x44\x03\x42" + numbers[:66]
    public = field(b"ssh-ed25519") + field(numbers[:32])
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(public) + field(numbers[:136])
    for key, kind in ((rsa, "der_key"), (curve, "der_key"), (openssh, "ssh_key"), (public, "ssh_key")):
        encoded = base64.b64encode(key).decode()
        for letters, width in ((encoded, 64), (encoded, 76), (encoded, 5000), (key.hex(), 64), (key.hex().upper(), 60), (key.hex().upper(), 5000)):
            for feed in ("\n", "\r\n", "\n    "):
                block = feed.join(letters[k : k + width] for k in range(0, len(letters), width))
                for before, after in (("-----BEGIN KEY-----" + feed, feed + "-----END KEY-----"), ("MAIN" + feed, feed + "then more"), ("", feed + "after it"), ("é: '", "'")):
                    found = [s for s in secret_scan.secrets(before + block + after) if s[0].endswith("_key")]
                    assert found == [(kind, len(before), len(before + block))], (kind, width, before)
    cut = base64.b64encode(rsa).decode()[:-64]
    assert secret_scan.secrets("\n".join(cut[k : k + 64] for k in range(0, len(cut), 64))) == []


def test_turns_read_back_as_written():
    # Made-up turns full of the template's own control strings.
    rng = random.Random(1)
    parts = ["<|im_end|>", "<|im_start|>", "<\\|", "<|", "\\", "\n", "%0A", "%", "assistant", " "]
    for _ in range(3000):
        role, text = ("".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(2))
        formatted, start, end = chat_format.render_turn(role, text)
        assert chat_format.parse_turns(formatted * 2) == [(role, text)] * 2
        assert chat_format.unescaped(formatted[start:end]) == text


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "The cat the", ""), (2, None, ""), (3, "dog", ""), (None, "", "")], TEXTS)
    found = {r.doc_id: r for r in scoring.language_scores(docs, docs.doc_id != 3).collect()}
    assert (found[1].train_tokens, found[1].n_tokens, found[3].n_known, found[None].n_tokens) == (5, 4, 1, 1)
    # Counts of the training texts: "the" 2, "cat" 1, end 2; three distinct.
    assert np.isclose(found[3].base_score, np.log10(1 / 9) + np.log10(3 / 9))
    assert found[1].score < found[2].score < 0


def test_archives_give_back_segmented_repeated_and_odd_pages(spark, scratch):
    long = "<p>é</p>" * 9000
    pages = [(5, "u", long), (3, "u v", long), (4, None, None), (6, "u", "tiny"), (7, "u", "tiny"), (8, "u", "WARC/1.1\r\n\r\n" * 20)]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.record_id.split(":")[2]: r for r in warc.read_archives(spark, path).collect()}
    assert {k: r.record_type for k, r in found.items()} == {str(i): "revisit" if i == 5 else "response" for i in range(3, 9)}
    assert all(r.complete for r in found.values()) and found["5"].refers_to == found["3"].record_id
    for page_id, _, html in pages[1:]:
        assert bytes(found[str(page_id)].payload) == (html or "").encode()
