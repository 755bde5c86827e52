import os
import random

import numpy as np
from tokenizers import Tokenizer

from zonal.llm.bpe import VOCABULARY_FILE, Codec, Vocabulary, decoded, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
LETTERS = "abcdeAB Σσςİıéé̈\t\n\x1c\x85\xa0 'sdmltrv0123٣½!?.,<|>中ก็‍\U0001f600\x00ǅﬁ가ᄀ"


def expected(texts):
    tokenizer = Tokenizer.from_file(PATH)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def test_random_texts_encode_and_decode_like_the_tokenizers_library():
    draw = random.Random(5)
    texts = ["".join(draw.choice(LETTERS) for _ in range(draw.randrange(50))) for _ in range(3000)]
    texts += ["", None, "a" * 5000, "ab" * 3000, "<|endoftext|>x<|startoftext|> <|endoftext|>", "a<|endof"]
    codec = Codec(Vocabulary(PATH))
    packed = codec.encode(texts)
    ids, back = expected(texts)
    assert [list(memoryview(p).cast("I")) for p in packed] == ids
    assert codec.decode(packed) == back


def test_merge_that_enables_an_earlier_merge_goes_first(tmp_path):
    # "bc" comes from rank 1 and takes part in rank 0 only through a second way to build "abc".
    merges = [["x", "ab"], ["a", "b"], ["b", "c"]]
    pieces = ["a", "b", "c", "x", "ab", "bc", "xab"]
    vocabulary = Vocabulary(PATH)
    ids = {p: i for i, p in enumerate(pieces)}
    vocabulary.merges = np.array([[ids[a], ids[b], ids[a + b]] for a, b in merges])
    keys = vocabulary.merges[:, 0] * (1 << 32) + vocabulary.merges[:, 1]
    vocabulary.rank_of = np.argsort(keys)
    vocabulary.keys = np.append(keys[vocabulary.rank_of], np.iinfo(np.int64).max)
    vocabulary.out_of_order = {1}
    vocabulary.inner = vocabulary.final = np.array([ids.get(chr(b), 0) for b in range(256)])
    found, counts = vocabulary.encode_words([b"xabab", b"bc"])
    assert [pieces[i] for i in found] == ["xab", "ab", "bc"]
    assert counts.tolist() == [2, 1]


def test_documents_keep_their_other_columns(documents):
    texts = [(1, "Hello world"), (2, None), (3, ""), (3, "Hello world")]
    rows = encode_documents(documents(texts)).withColumn("back", decoded("token_ids")).collect()
    ids, back = expected([t for _, t in texts])
    assert [list(memoryview(bytes(r.token_ids)).cast("I")) for r in rows] == ids
    assert [(r.n_tokens, r.back, r.row, r.words) for r in rows] == [(len(i), b, "kept", ["w"]) for i, b in zip(ids, back)]
    assert encode_documents(documents([])).count() == 0
