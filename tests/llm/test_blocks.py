from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if

from buyerlens.llm.blocks import BLOCK, SHARD, partition_into_blocks, read_totals
from buyerlens.llm.words import hash_strings, split_words
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize("fan_out", [3, 6])
def test_tree_aggregation_bounds_fan_out_and_fan_in_and_preserves_totals(
    spark, fan_out
):
    def hash_words(docs):
        words = split_words(docs["text"].combine_chunks())
        return {"words": hash_strings(words.vocabulary)[words.codes].tobytes()}

    def count_words(block, _):
        return np.unique(
            np.frombuffer(block["words"].as_buffer(), np.uint64), return_counts=True
        )

    def build_totals_table(block, responses):
        keys = count_words(block, None)[0].view(np.int64)
        totals = read_totals(responses, kinds=1)
        return pa.table(
            {"key": keys, "total": totals.sums[0], "credited": totals.credited}
        )

    texts = [f"everywhere {generate_text(i, 20, vocabulary=400)}" for i in range(300)]
    docs = create_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    blocks = partition_into_blocks(
        docs, hash_words, "words binary", block_bytes=1_100, fan_out=fan_out
    )
    responses_df = blocks.tally(count_words)

    assert blocks.count > 4 * fan_out
    messages = responses_df.select(BLOCK, SHARD).collect()
    assert max(Counter(sender for sender, _ in messages).values()) <= fan_out
    assert max(Counter(receiver for _, receiver in messages).values()) <= 2 * fan_out

    word_counts = Counter(" ".join(texts).split())
    keys = hash_strings(pa.array(list(word_counts))).view(np.int64).tolist()
    actual = blocks.apply(
        build_totals_table, responses_df, "key long, total long, credited boolean"
    )
    expected = [(key, total, 1) for key, total in zip(keys, word_counts.values())]
    assert_same_rows(actual.groupBy("key", "total").agg(count_if("credited")), expected)
