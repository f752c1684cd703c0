SELECT token, (generate_subscripts(embedding, 1) - 1)::INT AS dimension, unnest(embedding)::DOUBLE AS component
FROM word_vectors
