"""Words encoded in bulk against the tokenizer itself."""

import os
import random

from tokenizers import Tokenizer

from velostat.llm.tokens import WordEncoder


def test_words_get_the_ids_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    rng = random.Random(6)
    common = "etaoinshrdlucmfwypvbgkjqxz"
    letters = common * 6 + common.upper() + "éèüöäßñçøÅŒšž'’.,!?-\"0123456789"
    rare = "İŉĸ中文キ한é́\U0001f6b2½²٣ǅﬁ<>|\x00\x1c\u00a0\ufeff"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(60_000)]
    words += ["".join(rng.choices(letters + rare * 3, k=rng.randint(1, 9))) for _ in range(5_000)]
    words += ["it's", "we'll", "''s", "'S", "don't.", "a" * 3000, "<|endoftext|>"]
    encoder, tokenizer = WordEncoder(spec), Tokenizer.from_str(spec)
    texts = [" ".join(words[at : at + 50]) for at in range(0, len(words), 50)]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
