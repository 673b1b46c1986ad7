"""Texts cut on their bytes give the parts that plain string operations give."""

import re
from array import array

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roadmart.llm import token_files
from roadmart.llm.language_id import LanguageModel
from roadmart.llm.text_units import Memo, looked_up, text_parts, text_words
from tests.llm.support import tokenizer

TEXTS = st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab1<. \n\t\x0b\x1c\xa0é東　🙂 ")), st.text()), max_size=8)


def cut(parts_of, texts):
    # A slice, as tasks get them.
    parts, firsts = parts_of(pa.array(["x y", *texts, "z"], pa.string()).slice(1, len(texts)))
    parts = parts.to_pylist()
    return [[part.decode() for part in parts[a:b]] for a, b in zip(firsts, firsts[1:])]


@given(TEXTS)
def test_words(texts):
    assert cut(text_words, texts) == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


@given(TEXTS)
def test_parts_begin_only_at_spaces_before_visible_characters(texts):
    for text, parts in zip(texts, cut(text_parts, texts)):
        assert "".join(parts) == (text or "")
        assert all(re.match(r" [^\s<]", part) for part in parts[1:])
        assert not any(re.search(r"(?<!^) [!-;=-~é東🙂]", part) for part in parts)


@given(TEXTS)
def test_every_part_is_looked_up_in_its_place(texts):
    words, firsts = text_words(pa.array(texts, pa.string()))
    found, places = looked_up(words, Memo(lambda new: [word.upper() * 2 for word in new], size=3))
    got = [bytes(found[a:b]) for a, b in zip(places[firsts], places[firsts[1:]])]
    assert got == [b"".join(w.encode().upper() * 2 for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]


def test_numbers_and_signs_are_no_letters():
    model = LanguageModel(["en"], None, None)
    assert {model.predict(text) for text in ("½ ²", "①", "Ⅷ", "12 %", "", None)} == {("und", 0.0)}


def test_punctuation_after_a_letter_begins_a_new_part():
    parts, firsts = text_words(pa.array(["End. it's 1.5, a.b", None, ".x é."]), before_marks=True)
    assert parts.to_pylist() == [b"End", b".", b"it's", b"1.5,", b"a", b".b", b".x", "é.".encode()]
    assert firsts.tolist() == [0, 6, 6, 8]


def test_words_are_encoded_once_with_and_without_punctuation():
    memo, before_marks = token_files._encoder(tokenizer("word_bpe_49k.json"))
    asked = []
    counting = Memo(lambda new: asked.extend(new) or memo.compute(new))
    texts = ["word, word. word", "it's a.b! 1.5 Word?! <|endoftext|>. x"]
    words, firsts = text_words(pa.array(texts), before_marks)
    ids, places = looked_up(words, counting)
    assert asked.count(b"word") == 1 and b"word," not in asked
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    edges = places[firsts].tolist()
    assert [array("I", bytes(ids[a:b])).tolist() for a, b in zip(edges, edges[1:])] == [
        whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_stay_whole_for_a_tokenizer_that_joins_punctuation():
    joining = Tokenizer(models.WordLevel({"a.": 0, "?": 1}, "?"))
    joining.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert not token_files._cuts_before_marks(joining)
