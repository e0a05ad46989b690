"""Documents come back from their piece ids."""

from __future__ import annotations

import hashlib
import os

from meeplelens.llm import piece_codec


def test_checksums_are_those_of_the_decoded_documents(spark, tiny_dir):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = piece_codec.document_pieces(spark, tiny_dir).collect()
    assert rows and all(r["text_sha256"] == hashlib.sha256(library.decode(r["ids"]).encode()).hexdigest() for r in rows)
