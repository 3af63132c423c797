import pytest
from tokenizers import Tokenizer

from chalkline.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Provide a function that encodes a full text to token IDs with the reference tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
