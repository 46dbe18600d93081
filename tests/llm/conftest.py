import os

import pytest
from tokenizers import Tokenizer

from loanrisk.llm.tokens import DEFAULT_TOKENIZER, Vocabulary
from loanrisk.sources.workspace import materialize
from tests.llm.texts import make_edge_case_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null, empty, huge and duplicate texts, duplicate/null IDs and column name clashes."""
    return materialize(make_edge_case_documents_df(spark).coalesce(2), "odd-documents")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0), "no-documents")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of():
    """Reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
