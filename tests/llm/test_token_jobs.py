"""Token files and piece encoding: exact round trips against the tokenizer libraries."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, models, pre_tokenizers

from litmine.llm.piece_encoding import Normaliser, decode_pieces, encode_pieces
from litmine.llm.rans import LANES, STEPS, Coder
from litmine.llm.token_files import read_tokens, write_tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
TEXTS = ["The cat sat, on the mat.\nIt's  a DOG!..", None, "", " lead and trail ", "ÄÖ ñandú 中文字 🙂 é", "a▁b ▁ c", "<|endoftext|> x<|ENDOFTEXT|>", "tab\tand\r\nline", "long" * 5000, "The cat sat, on the mat.", "GELDİ. GELDİ, É. H\u0331 J\u030c.", "T\u0344 W\u0344 x"]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("size", [0, 1, LANES - 1, LANES * STEPS, 3 * LANES * STEPS + 17])
def test_coder_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(0, 5000).astype(np.uint32)
    coder = Coder(np.bincount(ids, minlength=5001))
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    if size > LANES * STEPS:
        assert len(block["stream_places"]) == 4
        spoilt = bytearray(block["stream"])
        spoilt[len(spoilt) // 2] ^= 1
        with pytest.raises(ValueError):
            coder.decode(block | {"stream": bytes(spoilt)})


@pytest.fixture(params=["words", "bytes"])
def model(request, tmp_path):
    """A tokenizer that ignores case and white space, and one that keeps every byte."""
    if request.param == "words":
        return f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer(models.BPE({letter: i for i, letter in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_path}/bytes.json")
    return f"{tmp_path}/bytes.json"


def test_token_files_round_trip(spark, tmp_path, model):
    write_tokens(rows(spark, TEXTS), model, f"{tmp_path}/tokens")
    found = sorted(read_tokens(spark, f"{tmp_path}/tokens").collect())
    tokenizer, start = Tokenizer.from_file(model), 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_pieces_and_their_source_bytes(spark):
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(rows(spark, TEXTS), model)
    for row, back, text in zip(sorted(encoded.collect()), sorted(decode_pieces(encoded, model).collect()), TEXTS, strict=True):
        assert row.ids == library.encode(text or "", add_eos=True)
        assert back.text == library.decode(row.ids)
        spans = [piece.end for piece in library.encode(text or "", return_type="proto").pieces]
        assert row.offsets == [0, *spans, len((text or "").encode())]


def test_normaliser_follows_the_character_map():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    for text in ["ﬁ ² Å  ｘ", "  plain  text ", "①②③ ㌔ ｶﾞ", "", "   ", "áb\tc"]:
        plain, origin = Normaliser(spec)(text.encode())
        assert plain == library.normalize(text)
        assert len(origin) == len(plain) + 1 and all(np.diff(origin) >= 0)
