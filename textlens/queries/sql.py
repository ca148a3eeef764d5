"""Building blocks of the DuckDB statements that specify the queries."""

DECADE = "corpus, decade"
IS_STRONG = "npmi >= 0.5 AND npmi < 1"
IS_NON_BLANK = r"regexp_matches(review_text, '[^ \t\r\n]')"
NEGATIVE = "('Negative', 'Very negative')"
POSITIVE = "('Positive', 'Very positive')"
ENGLISH_STOP_WORDS = "SELECT word FROM stop_words WHERE corpus = 'eng'"


def without_stop_pairs(rows: str) -> str:
    """The rows with neither word on their corpus's stop list."""
    return f"""
    SELECT * FROM ({rows}) AS p
    WHERE NOT EXISTS (SELECT 1 FROM stop_words AS s WHERE s.corpus = p.corpus AND s.word = p.w1)
      AND NOT EXISTS (SELECT 1 FROM stop_words AS s WHERE s.corpus = p.corpus AND s.word = p.w2)
    """


def counted(rows: str, by: str = DECADE) -> str:
    """``c12`` of each pair and group."""
    return f"SELECT {by}, w1, w2, sum(occurrences)::BIGINT AS c12 FROM ({rows}) GROUP BY ALL"


def marginals(counts: str, by: str = DECADE) -> str:
    """Pair counts with ``c1``, ``c2`` and ``n``."""
    return f"""
    SELECT *,
        (sum(c12) OVER (PARTITION BY {by}, w1))::BIGINT AS c1,
        (sum(c12) OVER (PARTITION BY {by}, w2))::BIGINT AS c2,
        (sum(c12) OVER (PARTITION BY {by}))::BIGINT AS n
    FROM ({counts})
    """


def scored(counts: str, by: str = DECADE) -> str:
    """``marginals`` with ``score``, ``pmi`` and ``npmi``."""
    return f"""
    SELECT *, round(information, 9) AS pmi, round(score, 9) AS npmi
    FROM (
        SELECT *, ln(c12::DOUBLE * n / (c1::DOUBLE * c2)) AS information,
            information / -ln(c12 / n) AS score
        FROM ({marginals(counts, by)}) WHERE c12 > 0 AND c12 < n
    )
    """


def ranked(counts: str, by: str = DECADE) -> str:
    """``scored`` with ``score_rank`` and ``rel_npmi``."""
    return f"""
    SELECT *, dense_rank() OVER (PARTITION BY {by} ORDER BY npmi DESC) AS score_rank,
        if(round(score_sum, 9) > 0 AND npmi <> 0, score / score_sum, 0) AS rel_npmi
    FROM (SELECT *, sum(score) OVER (PARTITION BY {by}) AS score_sum FROM ({scored(counts, by)}))
    """


def select_collocations(
    counts: str, min_npmi: float = 0.9, min_rel: float = 0.002, by: str = DECADE
) -> str:
    """The collocations among ``ranked``."""
    return f"""
    SELECT * REPLACE (score_rank::INT AS score_rank) FROM ({ranked(counts, by)})
    WHERE score_rank <= 99 AND npmi < 1 AND (npmi >= {min_npmi} OR rel_npmi >= {min_rel})
    """


def top_n(rows: str, by: str, order: str, places: int) -> str:
    """Each group's first rows, with their ``place``."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {by} ORDER BY {order}))::INT AS place
    FROM ({rows}) QUALIFY place <= {places}
    """


def tokens_expr(text: str) -> str:
    """An expression for the list of tokens in a text."""
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{M}}]+')"


def sentiment_label_expr(score: str) -> str:
    """An expression for the sentiment label of a score."""
    return f"""
    CASE WHEN {score} <= -3 THEN 'Very negative' WHEN {score} < 0 THEN 'Negative'
        WHEN {score} = 0 THEN 'Neutral' WHEN {score} < 3 THEN 'Positive' ELSE 'Very positive' END
    """


def normalize_label_expr(label: str) -> str:
    """An expression that maps unknown labels to ``other``."""
    known = f"{label} IN {NEGATIVE} OR {label} IN {POSITIVE} OR {label} = 'Neutral'"
    return f"CASE WHEN {known} THEN {label} ELSE 'other' END"


def is_sarcastic_expr(label: str) -> str:
    """An expression for the verdict on ``rating`` and a label."""
    return f"""
    coalesce(rating IN (4, 5) AND {label} IN {NEGATIVE}
        OR rating IN (1, 2) AND {label} IN {POSITIVE}, false)
    """


COLOR_EXPR = """
CASE sentiment WHEN 'Very negative' THEN 'darkred' WHEN 'Negative' THEN 'red'
    WHEN 'Positive' THEN 'lightgreen' WHEN 'Very positive' THEN 'darkgreen' ELSE 'black' END
"""
VERDICT_EXPR = "CASE WHEN is_sarcastic THEN 'Sarcasm is detected' ELSE 'Sarcasm is not detected' END"


def sentences(reviews: str = "FROM review_tasks") -> str:
    """One row per sentence of each review."""
    return rf"""
    SELECT task_id, (generate_subscripts(pieces, 1) - 1)::INT AS sent_pos,
        unnest(pieces) AS sentence
    FROM (
        SELECT task_id, [
            regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')
            FOR piece IN regexp_extract_all(review_text, '(?s).*?(?:[.!?][ \t\r\n]|$)')
            IF regexp_matches(piece, '[^ \t\r\n]')
        ] AS pieces
        FROM ({reviews})
    )
    """


def tokens(reviews: str = "FROM review_tasks") -> str:
    """Tokens, each also as a lower-case ``term`` with the ``previous`` one of its sentence."""
    return f"""
    SELECT *, lower(token) AS term,
        lag(lower(token)) OVER (PARTITION BY task_id, sent_pos ORDER BY tok_pos) AS previous
    FROM (
        SELECT task_id, sent_pos, (generate_subscripts(words, 1) - 1)::INT AS tok_pos,
            unnest(words) AS token
        FROM (SELECT *, {tokens_expr("sentence")} AS words FROM ({sentences(reviews)}))
    )
    """


def sentiments(
    reviews: str = "FROM review_tasks", lexicon: str = "sentiment_lexicon"
) -> str:
    """Readable reviews with their scores, ``sentiment`` and ``is_sarcastic``."""
    return f"""
    SELECT r.*, coalesce(opening, 0)::BIGINT AS score, coalesce(whole, 0)::BIGINT AS whole_score,
        {sentiment_label_expr("score")} AS sentiment, {is_sarcastic_expr("sentiment")} AS is_sarcastic
    FROM ({reviews}) AS r LEFT JOIN (
        SELECT task_id, sum(signed) FILTER (sent_pos = 0) AS opening, sum(signed) AS whole
        FROM (
            SELECT *, if(previous IN ('not', 'no', 'never'), -weight, weight) AS signed
            FROM ({tokens(reviews)}) JOIN {lexicon} ON word = term
        )
        GROUP BY task_id
    ) USING (task_id)
    WHERE {IS_NON_BLANK}
    """


def entities(reviews: str = "FROM review_tasks", gazetteer: str = "gazetteer") -> str:
    """One row per entity token of each review."""
    return f"""
    SELECT task_id,
        (row_number() OVER (PARTITION BY task_id ORDER BY sent_pos, tok_pos) - 1)::INT
            AS entity_pos,
        word, entity_type
    FROM ({tokens(reviews)}) JOIN {gazetteer} ON word = token
    WHERE entity_type IN ('PERSON', 'ORGANIZATION', 'LOCATION')
    """


def analysed_reviews(
    reviews: str = "FROM review_tasks",
    lexicon: str = "sentiment_lexicon",
    gazetteer: str = "gazetteer",
) -> str:
    """``sentiments`` with the fields of a summary and the number of ``mentions``."""
    return f"""
    SELECT s.*, {COLOR_EXPR} AS color, {VERDICT_EXPR} AS sarcasm,
        '[' || coalesce(listed, '') || ']' AS entity_list, coalesce(mentions, 0) AS mentions
    FROM ({sentiments(reviews, lexicon)}) AS s LEFT JOIN (
        SELECT task_id, string_agg(word, ', ' ORDER BY entity_pos) AS listed, count(*) AS mentions
        FROM ({entities(reviews, gazetteer)}) GROUP BY task_id
    ) USING (task_id)
    """


LINES_WITH_REJECT_REASON = """
SELECT *, CASE
    WHEN len(fields) < 3 THEN 'too_few_fields'
    WHEN words[1] = '' OR coalesce(words[2], '') = '' THEN 'bad_pair'
    WHEN NOT regexp_full_match(fields[2], '[0-9]{4}') THEN 'bad_year'
    WHEN NOT regexp_full_match(fields[3], '[0-9]+') THEN 'bad_count'
    WHEN try_cast(fields[3] AS BIGINT) IS NULL THEN 'bad_count'
END AS reason
FROM (
    SELECT *, string_split(raw_line, chr(9)) AS fields, string_split(fields[1], ' ') AS words
    FROM ngram_lines
)
"""
VALID_LINES = f"""
SELECT record_id, corpus, delivery_no, words[1] AS w1, words[2] AS w2,
    try_cast(fields[2] AS INT) AS pub_year, pub_year // 10 * 10 AS decade,
    try_cast(fields[3] AS BIGINT) AS occurrences
FROM ({LINES_WITH_REJECT_REASON}) WHERE reason IS NULL
"""
DELIVERED_PAIRS = without_stop_pairs(VALID_LINES)
DELIVERED_COUNTS = counted(DELIVERED_PAIRS)

ARCHIVE = """
SELECT corpus, pub_year, pub_year // 10 * 10 AS decade, w1, w2, occurrences FROM bigram_years
WHERE w1 <> '' AND w2 <> '' AND pub_year BETWEEN 1000 AND 9999 AND occurrences >= 0
"""
ARCHIVE_PAIRS = without_stop_pairs(ARCHIVE)
ARCHIVE_COUNTS = counted(ARCHIVE_PAIRS)
ARCHIVE_SCORES = scored(ARCHIVE_COUNTS)
STRONG_PAIRS = f"SELECT * FROM ({ARCHIVE_SCORES}) WHERE {IS_STRONG}"

# DuckDB's JSON reader also accepts NaN and trailing commas, which the queries reject.
REVIEWS_WITH_REJECT_REASON = rf"""
WITH parsed AS (SELECT *, try_cast(raw_line AS JSON) AS doc FROM review_lines),
judged AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
        WHEN json_type(doc, '$.reviews') IS DISTINCT FROM 'ARRAY' THEN 'missing_reviews'
    END AS reason
    FROM parsed
),
elements AS (
    SELECT file_id, line_id, product, (generate_subscripts(items, 1) - 1)::INT AS review_pos,
        unnest(items) AS item
    FROM (
        SELECT *, json_extract(doc, '$.reviews[*]') AS items,
            if(json_type(doc, '$.title') = 'VARCHAR', doc ->> '$.title', NULL) AS product
        FROM judged WHERE reason IS NULL
    )
),
typed AS (
    SELECT * EXCLUDE (item),
        if(json_type(item, '$.link') = 'VARCHAR', item ->> '$.link', NULL) AS link,
        if(json_type(item, '$.text') = 'VARCHAR', item ->> '$.text', NULL) AS review_text,
        if(regexp_full_match(item ->> '$.rating', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
            try_cast(trunc(try_cast(item ->> '$.rating' AS DOUBLE)) AS INT), NULL) AS rating
    FROM elements
)
SELECT *, CASE
    WHEN link IS NULL OR rating IS NULL OR review_text IS NULL THEN 'missing_field'
    WHEN NOT {IS_NON_BLANK} THEN 'blank_text'
END AS reason
FROM typed
UNION ALL BY NAME
SELECT file_id, line_id, reason FROM judged WHERE reason IS NOT NULL
"""
VALID_REVIEWS = f"""
SELECT *, line_id || '/' || review_pos AS task_id FROM ({REVIEWS_WITH_REJECT_REASON}) WHERE reason IS NULL
"""

DISTINCT_RESULTS = "SELECT DISTINCT * FROM review_results"
RESULT_ENTITIES = f"""
WITH pieces AS (
    SELECT result_id, file_id, link, generate_subscripts(tags, 1) AS tag_no, unnest(tags) AS tag
    FROM (SELECT *, string_split(entity_tags, chr(9)) AS tags FROM ({DISTINCT_RESULTS}))
)
SELECT result_id,
    (row_number() OVER (PARTITION BY result_id ORDER BY tag_no) - 1)::INT AS entity_pos,
    file_id, regexp_extract(tag, '(?s)^-(.+):', 1) AS word,
    regexp_extract(tag, '[A-Z]+$') AS entity_type, link
FROM pieces WHERE regexp_full_match(tag, '(?s)-.+:(PERSON|ORGANIZATION|LOCATION)')
"""
SUMMARIES = f"""
SELECT result_id, file_id, coalesce(link, '') AS link, sentiment, sent_at, {COLOR_EXPR} AS color,
    '[' || coalesce(listed, '') || ']' AS entity_list,
    {is_sarcastic_expr("sentiment")} AS is_sarcastic, {VERDICT_EXPR} AS sarcasm
FROM ({DISTINCT_RESULTS}) LEFT JOIN (
    SELECT result_id, string_agg(word, ', ' ORDER BY entity_pos) AS listed
    FROM ({RESULT_ENTITIES}) GROUP BY result_id
) USING (result_id)
"""
