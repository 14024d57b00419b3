"""Token ids word by word against encoding whole texts."""

import os
import random

from tokenizers import Tokenizer

from geovisits.llm import tokens


def test_same_ids_as_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(1)
    pieces = ["a", " ", "\n", "\t", " ", "　", "é", "'s", "字", "1", "!", "<|endoftext|>", "\x1c", "\r\n", "Ġ", "the"]
    texts = [None, "", " ", "x" * 50_000, *("".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(5000))]
    for text, ids in zip(texts, tokens.encode_documents(texts, definition), strict=True):
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
