import pytest
from tokenizers import Tokenizer

from kerbline.llm.queries import TOKENIZER_FILE
from kerbline.llm.token_ids import vocabulary_path
from tests.llm.corpora import corpus, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd():
    """The ``odd_corpus`` rows with a non-null id, with null text replaced by an empty string."""
    return [
        (doc_id, text or "") for doc_id, text in edge_case_rows() if doc_id is not None
    ]


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_clashing_columns(corpus(spark, edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty_corpus(odd_corpus):
    return odd_corpus.filter("doc_id = 99")


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of(tokenizer_path):
    """A function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
