"""Chats and web archives read back exactly what went in."""

import random

import pytest
import zstandard
from pyspark.sql import functions as F

from vaani.llm import chat_trees, warc_bundles
from vaani.session import scratch_path


def test_formatting_is_reversible():
    pick = random.Random(4)
    parts = ["<|im_start|>", "<|im_end|>", "<|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|", "a", "\n"]
    for _ in range(3000):  # texts made up of control strings
        turns = [(pick.choice(["user", "assistant", ""]), "".join(pick.choices(parts, k=pick.randint(0, 8)))) for _ in range(3)]
        text, mask = chat_trees.format_turns(turns)
        assert chat_trees.read_turns(text) == turns
        assert text.count("<|im_start|>") == 3 and "[INST]" not in text and "</s>" not in text
        assert [chat_trees.unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2])] == [
            said for role, said in turns if role == "assistant"]


def test_best_branch_of_a_tree_is_chosen(spark):
    rows = [(1, 0, None, 0.0), (1, 1, 0, 6.0), (1, 2, 0, 1.0), (1, 3, 2, 9.0), (1, 4, 3, None),
            (2, 7, 99, 1.0), (3, 1, 2, 1.0), (3, 2, 1, 1.0)]  # a lost parent, and a loop
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double")
    found = chat_trees.choose_paths(messages).orderBy("tree_id", "depth").collect()
    assert [(r.tree_id, r.leaf_id, r.message_id, r.depth) for r in found] == [
        (1, 1, 0, 0), (1, 1, 1, 1), (2, 7, 7, 0)]
    assert chat_trees.choose_paths(messages, branches=2).where("tree_id = 1").count() == 6


def test_long_threads_keep_every_turn(spark):
    turns = [(5, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(37)] + [(6, None, None, None), (6, 1, "user", "x")]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.tree_id: chat_trees.read_turns(r.formatted) for r in chat_trees.format_trees(chat_trees.threads(conversations)).collect()}
    assert found == {5: [(role, text) for _, _, role, text in turns[:37]], 6: [("", ""), ("user", "x")]}
    assert chat_trees.conversation_report(conversations.limit(0)).count() == 0


def test_turns_without_a_conversation_are_left_out(spark):
    turns = [(None, 1, "user", "a"), (None, 2, "user", "b"), (3, 1, "user", "c")]  # made up for the test
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert [(r.tree_id, r.text) for r in chat_trees.threads(conversations).collect()] == [(3, "c")]


@pytest.mark.parametrize("frame_bytes", [1, 700, 1 << 20])
def test_archives_read_back(spark, frame_bytes):
    rows = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "", ""), (5, "http://c\r\nX: y", "é" * 999), (5, "http://d", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "warc-test")
    index = warc_bundles.write_archives(warc_bundles.refer_to_copies(pages).coalesce(1), folder, frame_bytes)
    found = warc_bundles.read_archives(index, folder).orderBy("page_id", "payload_bytes").collect()
    digest = lambda text: warc_bundles.payload_digest(text.encode())
    assert [tuple(r) for r in found] == [
        (1, 4, digest("same"), "revisit", 2), (2, 4, digest("same"), "response", None),
        (3, 0, digest(""), "revisit", 4), (4, 0, digest(""), "response", None),
        (5, 3, digest("own"), "response", None), (5, 1998, digest("é" * 999), "response", None)]
    archive = spark.read.format("binaryFile").load(folder).first().content
    whole = zstandard.ZstdDecompressor().stream_reader(bytes(archive), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 6
    frames = index.agg(F.countDistinct("frame")).first()[0]
    assert archive[-4:] == (0x8F92EAB1).to_bytes(4, "little") and int.from_bytes(archive[-9:-5], "little") == frames
