"""Round-trip tests for the token store."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from corpuslake.llm.subwords import default_tokenizer
from corpuslake.llm.token_store import read_tokens, write_tokens
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, make_repetitive_corpus


def test_full_and_range_reads_return_written_tokens(spark, as_if_large, tmp_path):
    docs = [
        *sorted([*make_repetitive_corpus(), *[(10**6, "again")] * 30]),
        (None, "last"),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    n_tokens = 0
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        expected.append((doc_id, n_tokens, len(ids), ids.tobytes()))
        n_tokens += len(ids)

    path = str(tmp_path / "a [store]")
    assert (
        write_tokens(make_df(spark, docs[::-1]), path, end_id=7, shard_tokens=2000)
        == n_tokens
    )
    assert_rows_equal(read_tokens(spark, path), expected)
    for start, stop in (
        (expected[50][1], expected[120][1]),
        (n_tokens - 1, n_tokens),
        (n_tokens, 10**9),
    ):
        overlapping = [
            row for row in expected if row[1] < stop and row[1] + row[2] > start
        ]
        assert_rows_equal(read_tokens(spark, path, start, stop), overlapping)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_df(spark, docs), path)
