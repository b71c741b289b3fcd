import pytest

from shoptrail.llm.byte_bpe import Vocabulary
from shoptrail.llm.queries import PACKING_VOCABULARY
from shoptrail.llm.vocabularies import resolve_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_json(resolve_vocabulary_path(PACKING_VOCABULARY))
