"""Operations for building language-model training data: filtering, deduplication, packing and search."""
