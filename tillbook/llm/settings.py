"""Operator settings used by the built-in queries and the corpus pipeline."""

# Each pair is a file name in the tokenizer folder and its end-of-document token id.
PACKING_TOKENIZER = ("byte_bpe_50k.json", 0)
FILE_TOKENIZER = ("word_bpe_49k.json", 2)
SEQUENCE_LENGTH = 1024

NUM_SHARDS = 40

# Vectors whose id is a multiple of the stride are used as nearest-neighbour queries.
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

# Weights are assigned to sources round-robin. The mixture is MIX_VOLUME times the corpus size,
# and includes each document at most MAX_EPOCHS times.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
