import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from arrears.llm.chats import CLOSE, chat_digests, escape, format_chats, read_turns, unescape
from tests.conftest import data_path

#: Made-up texts that imitate the template's own markers.
TRICKY = [r"\### Assistant: </turn> ok", "### user:\nhi</turn>\n", "\\", "<\\/turn>", "####", "", None, "a\\\\b", "</turn", "ü😀\n" * 40, "x" * 9000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digests(rows):
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = {}
    for conv, turns in chats.items():
        turns = [(r, t) for *_, r, _, t in sorted(turns)]
        learned = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return out


def _digests(df):
    return {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_conversations_read_back(spark, scale):
    turns = spark.read.parquet(data_path(f"{scale}/conversations.parquet"))
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert _digests(chat_digests(turns)) == plain_digests(rows)


def test_tricky_texts_and_long_chats(spark):
    rng = random.Random(4)
    rows = [(1, i, rng.choice(["user", "assistant", "a:\nb", ":", None, "###"]), rng.choice(TRICKY)) for i in range(300)]
    rows += [(2, 0, "system", "be kind"), (2, 1, "system", "twice")] + [(2, i, "assistant", f"turn {i} " * 50) for i in range(2, 3000, 3)]
    rows += [(3, None, "assistant", "late"), (3, 5, "assistant", "same"), (3, 5, "assistant", "same"), (4, 0, "system", "alone")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, start int")
    assert _digests(chat_digests(turns)) == plain_digests(rows)
    assert chat_digests(turns.limit(0)).count() == 0


def test_escaping_is_reversible_and_hides_markers(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY if t], "text string").select("text", escape(F.col("text")).alias("safe"))
    for text, safe, back in df.select("text", "safe", unescape(F.col("safe"))).collect():
        assert back == text and "</turn>" not in safe and not re.search(r"(?<![\\#])###", safe)


def test_windows_keep_the_budget_the_system_turn_and_masked_history(spark):
    rows = [(1, 0, "system", "rules")] + [(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i}") for i in range(1, 200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_chats(turns, budget=100, history=30, tokens=F.lit(10))
    windows = windows.withColumn("turns", read_turns(F.col("text"))).orderBy("window").collect()
    seen, learned = [], []
    for i, w in enumerate(windows):
        texts = [t["text"] for t in w["turns"]]
        assert len(texts) * 10 <= 100 and texts[0] == "rules"
        old, new = texts[1 if i else 0 : w["repeated"]], texts[w["repeated"] :]
        assert old == seen[len(seen) - len(old) :] and len(old) <= 3
        assert i == 0 or old
        seen += new
        learned += [w["text"][s["start"] : s["start"] + s["chars"]] for s in w["loss"]]
        assert w["text"].count(CLOSE) == len(texts)
    assert seen == [r[3] for r in rows]
    assert learned == [r[3] for r in rows if r[2] == "assistant"]


def test_no_python_runs(spark):
    plan = chat_digests(spark.read.parquet(data_path("sf0.001/conversations.parquet")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_turns_without_a_conversation_form_one_chat(spark):
    # All turns are made up for the test.
    rows = [(None, 0, "system", "be brief")] + [(None, i, ("assistant", "user")[i % 2], f"text {i} " * 200) for i in range(1, 20)]
    rows += [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert format_chats(turns).filter("conv_id IS NULL").count() > 1
    found = {r[0]: tuple(r)[1:5] for r in chat_digests(turns).collect()}
    assert found == plain_digests(rows)
