"""Which texts have a language at all."""

from __future__ import annotations

import pytest

from wardmart.llm import language_id

SAMPLES = [("en", "the heron waits in the water"), ("ja", "鷺は水の中で待つ")]


@pytest.fixture(scope="module")
def model():
    return language_id.fit([(lang, *language_id.features(text)) for lang, text in SAMPLES])


# The replacement characters are made up for the test, as a broken decoding leaves them.
@pytest.mark.parametrize("text", ["\uff01\uff1f\u3002", "\uff11\uff12\uff13", "\ufffd\ufffd \ufffd", "\u2600\ufe0f", "\U0001f600", "12.5 %"])
def test_texts_without_letters_have_no_language(model, text):
    assert model.predict(text) == (language_id.UNKNOWN, 0.0)


def test_letters_of_every_script_count(model):
    assert [model.predict(text)[0] for _, text in SAMPLES] == [lang for lang, _ in SAMPLES]
    assert model.predict("\U00020000")[0] != language_id.UNKNOWN
