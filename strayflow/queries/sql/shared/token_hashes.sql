-- MurmurHash3 x86-32 with seed 42, unsigned. The sign does not change a remainder by 8 or 16.
WITH bytes AS (
    SELECT token, hex(encode(token)) || '00000000' AS digits, octet_length(encode(token)) AS size
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM value_tokens)
), words AS (
    -- Little-endian words; the last one holds the zero-padded tail.
    SELECT token, size, list_transform(
        range(size // 4 + 1),
        lambda i: ('0x' || digits[8 * i + 7:8 * i + 8] || digits[8 * i + 5:8 * i + 6]
            || digits[8 * i + 3:8 * i + 4] || digits[8 * i + 1:8 * i + 2])::UBIGINT::HUGEINT * 3432918353 % 4294967296
    ) AS words
    FROM bytes
), scrambled AS (
    SELECT token, size, list_transform(words, lambda k: ((k << 15) | (k >> 17)) * 461845907 % 4294967296) AS words
    FROM words
), mixed AS (
    SELECT token, xor(size, xor(words[-1], list_reduce(
        list_prepend(42::HUGEINT, words[:-2]),
        lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
    ))) AS h0
    FROM scrambled
), finished AS (
    SELECT
        token,
        xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2
    FROM mixed
)
SELECT token, xor(h2, h2 >> 16)::BIGINT AS hash FROM finished
