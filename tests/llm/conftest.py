import pytest

from logsentry.llm.bpe import Vocabulary
from logsentry.llm.corpus import resolve_tokenizer_path
from logsentry.llm.queries import RANKS_FILE
from tests.llm.support import with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from `(doc_id, text)` tuples or plain strings.

    The DataFrame always includes `CONFLICTING_COLUMNS` to expose column name collisions.
    """

    def create_documents_df(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return with_conflicting_columns(
            spark.createDataFrame(rows, "doc_id long, text string")
        )

    return create_documents_df
