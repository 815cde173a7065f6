"""Result columns of the corpus analyses against plain Python over the same rows.

All texts are made up for the tests, those of toxic documents too.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import queries
from tests.llm.texts import ODD_TEXTS, documents, prose, save


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(12)
    some = [*ODD_TEXTS, "long word " * 5_000]
    for i in range(150):
        insult = " you vile stinking oaf " * 3 if i % 3 == 0 else ""
        some.append(prose(rng, rng.randrange(20, 90)) + insult + ("\n Shared Footer \n" if i % 5 == 0 else ""))
    some += some[-4:]
    return {5 * i + 2: text for i, text in enumerate(some)}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    save(documents(spark, list(texts.items())), folder, "documents")
    toxic = [(i, None, int("vile" in (text or ""))) for i, text in texts.items()]
    save(spark.createDataFrame(toxic, "doc_id long, quality int, toxic int"), folder, "labels")
    passages = [(f"i{i}", text) for i, text in list(texts.items())[-12:-8]] + [("none", None)]
    save(spark.createDataFrame(passages, "item_id string, text string"), folder, "benchmark")
    pages = [(i, f"https://example.org/{i % 7}", text) for i, text in texts.items()]
    pages += [(10_000 + i, "https://example.org/copy", "<p>" + "word " * 400) for i in range(3)]
    save(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "pages")
    return folder


def rows_of(found, texts) -> dict:
    rows = {r.doc_id: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    return rows


def test_token_counts_equal_the_library(spark, tables, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    for i, r in rows_of(queries.token_counts(spark, tables), texts).items():
        n = len(model.encode(texts[i] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[i] or "").encode()), n, n > 4_096)


def test_digests_of_ids_and_decoded_texts_equal_the_library(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, r in rows_of(queries.bpe_round_trip(spark, tables), texts).items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))


def test_shards_state_size_checksum_and_gapless_slots(spark, tables, texts):
    slots = defaultdict(list)
    for i, r in rows_of(queries.document_shards(spark, tables), texts).items():
        raw = (texts[i] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())


def test_leaks_name_the_items_in_order(spark, tables, texts):
    found = rows_of(queries.benchmark_leaks(spark, tables), texts)
    items = list(texts)[-12:-8]
    for i, r in found.items():
        assert r.contaminated == (r.n_hit > 0) == (r.n_items > 0)
        if i in items:
            assert r.n_hit == r.n_words > 0 and r.n_items == 1 and r.items_sha256 == sha256(f"i{i}")
    assert found[2].items_sha256 == sha256("") and not found[2].contaminated


def test_common_lines_go_and_the_others_stay(spark, tables, texts):
    lines = {i: (text or "").split("\n") for i, text in texts.items()}

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    times = Counter(k for some in lines.values() for k in {key(line) for line in some} if k)
    assert times["shared footer"] >= 30
    for i, r in rows_of(queries.without_common_lines(spark, tables), texts).items():
        kept = [line for line in lines[i] if times[key(line)] < 10]
        assert (r.n_lines, r.n_dropped) == (len(lines[i]), len(lines[i]) - len(kept))
        assert r.kept_sha256 == sha256("\n".join(kept))


def test_pages_come_back_with_their_digests(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    last = {payload: i for i, payload in sorted(pages.items())}
    found = {r.page_id: r for r in queries.archived_pages(spark, tables).collect()}
    assert found.keys() == pages.keys() and any(r.refers_to == 10_002 for r in found.values())
    for i, r in found.items():
        payload = pages[i]
        first = last[payload] if len(payload) >= 1_000 and last[payload] != i else None
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)


def test_scores_keep_to_the_fold_and_the_threshold(spark, tables, texts):
    found = rows_of(queries.toxicity_scores(spark, tables), texts)
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    toxic = [found[i].score for i, text in texts.items() if "vile" in (text or "") and found[i].held_out]
    clean = [found[i].score for i, text in texts.items() if len(text or "") > 99 and "vile" not in text and found[i].held_out]
    assert min(toxic) > max(clean)


def test_held_out_labels_change_no_score(spark, tables, texts, tmp_path):
    folder = str(tmp_path)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    save(labels.withColumn("toxic", flipped), folder, "labels")
    save(spark.read.parquet(f"{tables}/documents.parquet"), folder, "documents")
    before, after = (rows_of(queries.toxicity_scores(spark, t), texts) for t in (tables, folder))
    assert all(abs(before[i].score - after[i].score) < 1e-9 for i in texts)


def test_strict_personal_data_has_counts_and_a_digest(spark, tmp_path):
    # Made-up addresses, and a card number that is published for testing.
    text = "Ask ann@example.org or 10.0.0.7, card 4111 1111 1111 1111, phone +1 (743) 555-3824, but not 999.1.1.1"
    save(documents(spark, [(1, text), (2, None)]), str(tmp_path), "documents")
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    parts = [("email", "ann@example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]
    spans = [f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" for kind, part in parts]
    one, two = found[1], found[2]
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 1, 1)
    assert one.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(one.spans.split(","))
    assert (two.n_email, two.n_ip, two.n_card, two.n_phone, two.base_sha256, two.spans) == (0, 0, 0, 0, sha256(""), "")
