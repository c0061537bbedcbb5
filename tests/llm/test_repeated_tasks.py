"""Results are unchanged when a task fails while reading the corpus and is retried, e.g. after executor loss."""

import pytest
from pyspark import TaskContext

from snapharbor.llm.corpus import store
from snapharbor.llm.jaccard_join import near_duplicate_groups
from snapharbor.llm.substring_dedup import remove_repeated_words
from snapharbor.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_corpus_df, generate_edge_case_corpus


@pytest.mark.parametrize(
    "operator", [remove_repeated_words, remove_repeated_bytes, near_duplicate_groups]
)
def test_task_retry_does_not_change_results(spark, tmp_path, operator):
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("task ended by the test")

    docs_df = store(
        create_corpus_df(spark, generate_edge_case_corpus(1)).select("doc_id", "text")
    )
    results = map(
        operator, (docs_df.mapInArrow(fail_first_attempt, docs_df.schema), docs_df)
    )
    assert_same_rows(
        *(result_df.selectExpr("to_json(struct(*)) AS row") for result_df in results)
    )
    assert failure_marker.exists()
