import os

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.bpe import BytePairTokenizer
from shoptrail.llm.queries import read_corpus_table
from shoptrail.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import collect_sorted_by_id


@pytest.fixture(scope="session")
def tokenizer():
    return BytePairTokenizer.from_file()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def sample_documents(spark, sample_data):
    return collect_sorted_by_id(read_corpus_table(spark, sample_data, "documents"))
