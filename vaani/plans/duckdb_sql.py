"""DuckDB SQL stating what several jobs return, used to test them.

The tables are registered as views under their own names. The WAV header
walk is a recursive CTE over the hex text of each file: little-endian
fields are re-ordered byte by byte and parsed from hex. Words are recoded
to one character each per pair so DuckDB's ``levenshtein`` counts word
edits, and the same is done for code points because DuckDB's distance
counts bytes.
"""

from __future__ import annotations


def _le(hex_expr: str, nbytes: int) -> str:
    parts = " || ".join(f"substring({hex_expr}, {2 * i + 1}, 2)" for i in reversed(range(nbytes)))
    return f"('0x' || {parts})::UBIGINT"


def _at(pos: str, nbytes: int) -> str:
    return f"substring(h, 2 * ({pos}) + 1, {2 * nbytes})"


# One row per clip_audio row: status, fmt fields and data chunk extent.
CLIP_HEADERS_CTE = f"""
hx AS (
  SELECT audio_path, hex(content) AS h, octet_length(content) AS n FROM clip_audio
),
walk AS (
  SELECT audio_path, h, n, 0 AS step, 12::BIGINT AS pos,
         NULL::BIGINT AS format_tag, NULL::BIGINT AS channels, NULL::BIGINT AS sample_rate,
         NULL::BIGINT AS block_align, NULL::BIGINT AS bits,
         NULL::BIGINT AS declared, NULL::BIGINT AS present, NULL::BIGINT AS data_offset, FALSE AS saw_data,
         CASE WHEN n >= 12 AND substring(h, 1, 8) = '52494646' AND substring(h, 17, 8) = '57415645'
              THEN NULL ELSE 'not_riff' END AS status
  FROM hx
  UNION ALL
  SELECT audio_path, h, n, step + 1,
         CASE WHEN id = '666D7420' AND body + 14 <= n AND size >= 14 AND (size < 16 OR body + 16 <= n) THEN body + size + size % 2
              WHEN id = '64617461' AND format_tag IS NOT NULL THEN pos
              WHEN id = '666D7420' THEN pos
              ELSE body + size + size % 2 END,
         CASE WHEN id = '666D7420' AND body + 14 <= n AND size >= 14 AND (size < 16 OR body + 16 <= n) THEN {_le(_at('body', 2), 2)} ELSE format_tag END,
         CASE WHEN id = '666D7420' AND body + 14 <= n AND size >= 14 AND (size < 16 OR body + 16 <= n) THEN {_le(_at('body + 2', 2), 2)} ELSE channels END,
         CASE WHEN id = '666D7420' AND body + 14 <= n AND size >= 14 AND (size < 16 OR body + 16 <= n) THEN {_le(_at('body + 4', 4), 4)} ELSE sample_rate END,
         CASE WHEN id = '666D7420' AND body + 14 <= n AND size >= 14 AND (size < 16 OR body + 16 <= n) THEN {_le(_at('body + 12', 2), 2)} ELSE block_align END,
         CASE WHEN id = '666D7420' AND body + 16 <= n AND size >= 16 THEN {_le(_at('body + 14', 2), 2)}
              WHEN id = '666D7420' AND body + 14 <= n AND size >= 14 THEN NULL ELSE bits END,
         CASE WHEN id = '64617461' THEN size ELSE declared END,
         CASE WHEN id = '64617461' THEN greatest(0, least(size, n - body)) ELSE present END,
         CASE WHEN id = '64617461' THEN body ELSE data_offset END,
         saw_data OR id = '64617461',
         CASE WHEN id = '666D7420' AND body + CASE WHEN size >= 16 THEN 16 ELSE 14 END > n THEN 'no_data'
              WHEN id = '666D7420' AND size < 14 THEN 'bad_fmt'
              WHEN id = '64617461' AND format_tag IS NOT NULL THEN 'ok'
              ELSE NULL END
  FROM (
    SELECT *, {_at('pos', 4)} AS id, {_le(_at('pos + 4', 4), 4)}::BIGINT AS size, pos + 8 AS body
    FROM walk WHERE status IS NULL AND pos + 8 <= n
  )
),
last_step AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY audio_path ORDER BY step DESC) = 1
),
clip_headers AS (
  SELECT audio_path, n AS content_length, format_tag, bits, saw_data, declared, present, data_offset,
         CASE WHEN status = 'ok' AND (coalesce(sample_rate, 0) = 0 OR coalesce(block_align, 0) = 0
                                       OR coalesce(channels, 0) = 0) THEN 'bad_fmt'
              ELSE coalesce(status, 'no_data') END AS status,
         channels, sample_rate, block_align
  FROM last_step
),
clip_probes AS (
  SELECT audio_path,
         CASE WHEN status = 'ok' THEN (present // block_align) / sample_rate ELSE -1.0 END AS duration_seconds,
         CASE WHEN status = 'ok' THEN sample_rate::INTEGER END AS sample_rate,
         CASE WHEN status = 'ok' THEN channels::INTEGER END AS channels
  FROM clip_headers
)"""

# Manifest rows after cleaning (no dedup) and the processed manifest.
PROCESSED_CTE = CLIP_HEADERS_CTE + """,
cleaned AS (
  SELECT audio_path, trim(lower(text), ' ') AS text, lower(language) AS language, lower(split) AS split,
         speaker_id, source, recorded_at, batch_file, received_at
  FROM manifest_rows
  WHERE audio_path IS NOT NULL AND text IS NOT NULL AND language IS NOT NULL AND split IS NOT NULL
    AND lower(language) IN ('te', 'hi', 'en') AND lower(split) IN ('train', 'validation', 'test')
    AND length(trim(lower(text), ' ')) BETWEEN 1 AND 300
),
deduped AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY audio_path, text, language, split ORDER BY received_at) = 1
),
processed AS (
  SELECT d.*, coalesce(p.duration_seconds, -1.0) AS duration_seconds
  FROM deduped d LEFT JOIN clip_probes p USING (audio_path)
  WHERE coalesce(p.duration_seconds, -1.0) BETWEEN 0.5 AND 30.0
)"""

_WITH = "WITH RECURSIVE " + PROCESSED_CTE.strip() + "\n"

PROBE_CLIP_DURATIONS = "WITH RECURSIVE " + CLIP_HEADERS_CTE.strip() + "\nSELECT * FROM clip_probes"

CORPUS_STATS = _WITH + """
SELECT language, split, count(*) AS num_samples,
       round(sum(duration_seconds) / 3600, 3) AS hours,
       round(avg(duration_seconds), 3) AS avg_duration_seconds
FROM processed GROUP BY language, split ORDER BY language, split"""

PREPROCESS_MANIFEST_KEYS = _WITH + """
SELECT audio_path, text, language, split, duration_seconds FROM processed"""

REJECTION_BREAKDOWN = _WITH + """
, labelled AS (
  SELECT CASE
    WHEN m.audio_path IS NULL OR m.text IS NULL OR m.language IS NULL OR m.split IS NULL THEN 'null'
    WHEN lower(m.language) NOT IN ('te', 'hi', 'en') THEN 'language'
    WHEN lower(m.split) NOT IN ('train', 'validation', 'test') THEN 'split'
    WHEN length(trim(lower(m.text), ' ')) NOT BETWEEN 1 AND 300 THEN 'text_length'
    WHEN coalesce(p.duration_seconds, -1.0) = -1.0 THEN 'unreadable'
    WHEN p.duration_seconds NOT BETWEEN 0.5 AND 30.0 THEN 'duration'
    ELSE 'pass' END AS reason,
    m.audio_path, trim(lower(m.text), ' ') AS t, lower(m.language) AS l, lower(m.split) AS s
  FROM manifest_rows m LEFT JOIN clip_probes p USING (audio_path)
),
counts AS (
  SELECT reason, count(*) AS c FROM labelled WHERE reason <> 'pass' GROUP BY reason
  UNION ALL SELECT 'kept', count(*) FROM (SELECT DISTINCT audio_path, t, l, s FROM labelled WHERE reason = 'pass')
  UNION ALL SELECT 'duplicate', (SELECT count(*) FROM labelled WHERE reason = 'pass')
                              - (SELECT count(*) FROM (SELECT DISTINCT audio_path, t, l, s FROM labelled WHERE reason = 'pass'))
),
reasons AS (
  SELECT * FROM (VALUES (0, 'null'), (1, 'language'), (2, 'split'), (3, 'text_length'),
                        (4, 'unreadable'), (5, 'duration'), (6, 'duplicate'), (7, 'kept')) r(ord, reason)
)
SELECT r.reason, coalesce(c.c, 0) AS num_rows FROM reasons r LEFT JOIN counts c USING (reason) ORDER BY r.ord"""

DATASET_HOURS_REPORT = _WITH + """
SELECT coalesce(language, 'all') AS language, coalesce(split, 'all') AS split, count(*) AS num_samples,
       sum(duration_seconds) / 3600 AS hours, count(DISTINCT speaker_id) AS speakers
FROM processed GROUP BY ROLLUP (language, split)"""

SPEAKER_HOURS = _WITH + """
, per AS (
  SELECT speaker_id, language, count(*) AS num_samples, count(DISTINCT audio_path) AS distinct_clips,
         sum(duration_seconds) / 3600 AS hours
  FROM processed GROUP BY speaker_id, language
)
SELECT *, hours / sum(hours) OVER (PARTITION BY language) AS share FROM per"""

DURATION_HISTOGRAM = _WITH + """
SELECT language, floor(duration_seconds)::INTEGER AS bin, count(*) AS num_samples,
       sum(duration_seconds) / 3600 AS hours
FROM processed GROUP BY ALL"""

SPLIT_LEAKAGE_REPORT = _WITH + """
SELECT audio_path, list_sort(list(DISTINCT split)) AS splits, count(*) AS num_rows,
       count(DISTINCT text) AS num_texts
FROM processed GROUP BY audio_path HAVING count(DISTINCT split) >= 2"""

SPEAKER_SPLIT_OVERLAP = _WITH + """
SELECT speaker_id, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'validation') AS validation_rows,
       count(*) FILTER (split = 'test') AS test_rows, sum(duration_seconds) / 3600 AS hours
FROM processed WHERE speaker_id IS NOT NULL GROUP BY speaker_id HAVING count(DISTINCT split) >= 2"""

TOP_SPEAKERS_BY_HOURS = _WITH + """
, per AS (
  SELECT language, speaker_id, sum(duration_seconds) AS total, count(*) AS num_samples
  FROM processed WHERE speaker_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY total DESC, speaker_id) AS rank FROM per
)
SELECT language, rank::INTEGER AS rank, speaker_id, total / 3600 AS hours, num_samples
FROM ranked WHERE rank <= 10"""

TRANSCRIPT_REUSE = _WITH + """
SELECT language, text, count(DISTINCT audio_path) AS distinct_clips, count(DISTINCT split) AS num_splits,
       bool_or(split = 'test') AS in_test
FROM processed GROUP BY language, text HAVING count(DISTINCT audio_path) >= 3"""

SPEAKING_RATE_OUTLIERS = _WITH + """
, rated AS (
  SELECT audio_path, text, language, split,
         len(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda w: w <> '')) AS words,
         duration_seconds, length(text) / duration_seconds AS chars_per_second
  FROM processed
)
SELECT *, CASE WHEN chars_per_second < 2.0 THEN 'slow' ELSE 'fast' END AS flag
FROM rated WHERE chars_per_second < 2.0 OR chars_per_second > 30.0"""

DAILY_INTAKE_HOURS = _WITH + """
, keyed AS (
  SELECT audio_path, text, language, split, min(received_at) AS first_received_at
  FROM cleaned GROUP BY ALL
), kept AS (
  SELECT k.*, p.duration_seconds FROM keyed k JOIN clip_probes p USING (audio_path)
  WHERE p.duration_seconds BETWEEN 0.5 AND 30.0
), daily AS (
  SELECT CAST(first_received_at AT TIME ZONE 'UTC' AS DATE) AS day, language, count(*) AS num_samples,
         sum(duration_seconds) / 3600 AS hours
  FROM kept GROUP BY ALL
)
SELECT *, sum(hours) OVER (PARTITION BY language ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative_hours
FROM daily"""

MISSING_AUDIO_REPORT = """
SELECT audio_path, count(*) AS num_rows, min(received_at) AS first_received_at,
       count(DISTINCT batch_file) AS num_batches
FROM manifest_rows m
WHERE audio_path IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clip_audio c WHERE c.audio_path = m.audio_path)
GROUP BY audio_path"""

FILTER_EXISTING_AUDIO = """
SELECT m.* FROM manifest_rows m WHERE m.audio_path IN (SELECT audio_path FROM clip_audio)"""

MANIFEST_BATCH_AUDIT = """
SELECT batch_file, count(*) AS num_rows, count(DISTINCT audio_path) AS distinct_paths,
       count(*) FILTER (audio_path IS NULL OR text IS NULL OR language IS NULL OR split IS NULL)
         AS null_required_rows,
       count(*) FILTER (recorded_at < received_at - INTERVAL 72 HOUR) AS late_rows,
       count(*) FILTER (recorded_at IS NULL) AS null_recorded_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM manifest_rows GROUP BY batch_file"""

AUDIO_FORMAT_INVENTORY = "WITH RECURSIVE " + CLIP_HEADERS_CTE.strip() + """
, labelled AS (
  SELECT h.*, c.length,
         CASE WHEN h.status <> 'ok' THEN 'unreadable'
              WHEN format_tag = 1 AND bits = 16 THEN 'pcm16'
              WHEN format_tag = 3 AND bits = 32 THEN 'float32' ELSE 'other' END AS encoding
  FROM clip_headers h JOIN clip_audio c USING (audio_path)
)
SELECT encoding, CASE WHEN status = 'ok' THEN sample_rate::INTEGER END AS sample_rate,
       CASE WHEN status = 'ok' THEN channels::INTEGER END AS channels,
       count(*) AS num_clips, sum(length) AS total_bytes,
       coalesce(sum(CASE WHEN status = 'ok' THEN (present // block_align) / sample_rate END), 0) / 3600 AS hours
FROM labelled GROUP BY ALL"""

TRUNCATED_AUDIO_REPORT = "WITH RECURSIVE " + CLIP_HEADERS_CTE.strip() + """
SELECT audio_path, CASE WHEN saw_data THEN declared END AS declared_bytes,
       CASE WHEN saw_data THEN present ELSE 0 END AS present_bytes, content_length AS length
FROM clip_headers
WHERE status <> 'not_riff' AND ((saw_data AND declared > present) OR (status = 'no_data' AND NOT saw_data))"""

DUPLICATE_AUDIO_CONTENT = """
SELECT lower(sha256(content)) AS content_sha256, list_sort(list(audio_path)) AS paths,
       count(*) AS num_clips, octet_length(any_value(content)) AS length
FROM clip_audio WHERE octet_length(content) > 0
GROUP BY content HAVING count(*) >= 2"""

LABEL_LENGTH_STATS = """
SELECT split, count(*) AS num_examples, min(len(labels))::INTEGER AS min_len,
       max(len(labels))::INTEGER AS max_len_seen, avg(len(labels)) AS mean_len,
       sum(len(labels)) AS total_tokens,
       count(*) FILTER (len(labels) = 0 OR labels[1] IS DISTINCT FROM 1) AS without_bos,
       count(*) FILTER (len(labels) > 225) AS over_max_len
FROM token_labels GROUP BY split"""

# Pairs of evaluation references and run predictions with their counts.
# Words (and, for characters, code points) are recoded per pair to one
# single-byte character each, because DuckDB's levenshtein counts bytes;
# this holds for pairs with at most 127 distinct symbols.
SCORED_CTE = PROCESSED_CTE + """,
runs AS (SELECT DISTINCT run_id FROM hypotheses),
preds AS (SELECT DISTINCT run_id, audio_path, prediction FROM hypotheses),
refs AS (SELECT * FROM processed WHERE split IN ('validation', 'test')),
pairs AS (
  SELECT r.run_id, f.audio_path, f.text, f.language, f.split, f.speaker_id, f.source, f.duration_seconds,
         p.audio_path IS NOT NULL AS has_prediction,
         p.audio_path IS NOT NULL AND p.prediction IS NULL AS prediction_is_null,
         coalesce(p.prediction, '') AS prediction
  FROM refs f CROSS JOIN runs r
  LEFT JOIN preds p ON p.run_id = r.run_id AND p.audio_path = f.audio_path
),
tok AS (
  SELECT *, list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda w: w <> '') AS rw,
            list_filter(regexp_split_to_array(prediction, '[ \\t\\n\\r\\f]+'), lambda w: w <> '') AS hw
  FROM pairs
),
coded AS (
  SELECT *, list_distinct(list_concat(rw, hw)) AS wv,
         string_split(array_to_string(rw, ' '), '') AS rc, string_split(array_to_string(hw, ' '), '') AS hc
  FROM tok
),
scored AS (
  SELECT run_id, audio_path, text, language, split, speaker_id, source, duration_seconds, prediction,
         has_prediction, prediction_is_null,
         levenshtein(array_to_string(list_transform(rw, lambda w: chr(list_position(wv, w))), ''),
                     array_to_string(list_transform(hw, lambda w: chr(list_position(wv, w))), '')) AS word_edits,
         len(rw) AS ref_words, len(hw) AS hyp_words,
         levenshtein(array_to_string(list_transform(rc, lambda c: chr(list_position(list_distinct(list_concat(rc, hc)), c))), ''),
                     array_to_string(list_transform(hc, lambda c: chr(list_position(list_distinct(list_concat(rc, hc)), c))), ''))
           AS char_edits,
         length(array_to_string(rw, ' ')) AS ref_chars
  FROM coded
)"""

_SCORED = "WITH RECURSIVE " + SCORED_CTE.strip() + "\n"

PER_UTTERANCE_ERRORS = _SCORED + """
SELECT run_id, audio_path, text, language, split, word_edits, ref_words, hyp_words, char_edits, ref_chars,
       word_edits / nullif(ref_words, 0) AS wer
FROM scored"""

EVALUATION_METRICS = _SCORED + """
SELECT run_id, split, count(*) AS num_samples, sum(word_edits) AS word_edits, sum(ref_words) AS ref_words,
       sum(char_edits) AS char_edits, sum(ref_chars) AS ref_chars,
       sum(word_edits) / nullif(sum(ref_words), 0) AS wer, sum(char_edits) / nullif(sum(ref_chars), 0) AS cer
FROM scored GROUP BY run_id, split"""

LANGUAGE_ERROR_BREAKDOWN = _SCORED + """
SELECT run_id, split, coalesce(language, 'all') AS language, count(*) AS num_samples,
       sum(word_edits) AS word_edits, sum(ref_words) AS ref_words,
       sum(char_edits) AS char_edits, sum(ref_chars) AS ref_chars,
       sum(word_edits) / nullif(sum(ref_words), 0) AS wer, sum(char_edits) / nullif(sum(ref_chars), 0) AS cer
FROM scored GROUP BY GROUPING SETS ((run_id, split, language), (run_id, split))"""

WER_BY_SPEAKER = _SCORED + """
SELECT run_id, speaker_id, count(*) AS num_samples, sum(word_edits) AS word_edits, sum(ref_words) AS ref_words,
       sum(word_edits) / nullif(sum(ref_words), 0) AS wer
FROM scored WHERE split = 'test' GROUP BY run_id, speaker_id"""

EMPTY_PREDICTION_REPORT = _SCORED + """
SELECT run_id, split, count(*) AS num_samples, count(*) FILTER (NOT has_prediction) AS missing,
       count(*) FILTER (prediction_is_null) AS null_predictions,
       count(*) FILTER (has_prediction AND NOT prediction_is_null AND hyp_words = 0) AS blank_predictions
FROM scored GROUP BY run_id, split"""

PAIR_PREDICTIONS = _SCORED + """
SELECT run_id, audio_path, text, language, split, prediction, has_prediction FROM scored WHERE split = 'test'"""

_WORDS = "list_filter(regexp_split_to_array({col}, '[ \\t\\n\\r\\f]+'), lambda w: w <> '')"

VOCABULARY_FREQUENCY = _WITH + f"""
, toks AS (
  SELECT language, row_number() OVER () AS rid, {_WORDS.format(col='text')} AS ws
  FROM processed WHERE split = 'train'
), exploded AS (SELECT language, rid, unnest(ws) AS word FROM toks)
SELECT language, word, count(*) AS occurrences, count(DISTINCT rid) AS num_utterances
FROM exploded GROUP BY language, word"""

OOV_RATE = _WITH + f"""
, toks AS (SELECT language, split, {_WORDS.format(col='text')} AS ws FROM processed),
tokens_ AS (SELECT language, split, unnest(ws) AS word FROM toks),
vocab AS (SELECT DISTINCT language, word FROM tokens_ WHERE split = 'train'),
ev AS (
  SELECT t.language, t.split, t.word, v.word IS NULL AS oov
  FROM tokens_ t LEFT JOIN vocab v ON v.language = t.language AND v.word = t.word
  WHERE t.split IN ('validation', 'test')
),
agg AS (
  SELECT language, split, count(*) AS tokens, count(*) FILTER (oov) AS oov_tokens,
         count(DISTINCT word) AS distinct_words, count(DISTINCT word) FILTER (oov) AS oov_distinct
  FROM ev GROUP BY language, split
),
groups AS (SELECT DISTINCT language, split FROM processed WHERE split IN ('validation', 'test'))
SELECT g.language, g.split, coalesce(tokens, 0) AS tokens, coalesce(oov_tokens, 0) AS oov_tokens,
       coalesce(distinct_words, 0) AS distinct_words, coalesce(oov_distinct, 0) AS oov_distinct,
       oov_tokens / nullif(tokens, 0) AS oov_rate
FROM groups g LEFT JOIN agg a ON a.language = g.language AND a.split = g.split"""

CHARACTER_INVENTORY = _WITH + """
, rows_ AS (SELECT language, text, row_number() OVER () AS rid FROM processed),
chars AS (SELECT language, rid, unnest(string_split(text, '')) AS ch FROM rows_)
SELECT language, unicode(ch)::INTEGER AS code_point, count(*) AS occurrences, count(DISTINCT rid) AS num_utterances
FROM chars GROUP BY language, unicode(ch)"""

SCRIPT_MISMATCH_ROWS = _WITH + """
, chars AS (SELECT audio_path, text, language, split, unnest(string_split(text, '')) AS ch FROM processed),
marked AS (
  SELECT *, regexp_matches(ch, '^[\\p{L}\\p{M}]$') AS is_letter,
         CASE language WHEN 'hi' THEN unicode(ch) BETWEEN 2304 AND 2431
                       WHEN 'te' THEN unicode(ch) BETWEEN 3072 AND 3199
                       WHEN 'en' THEN unicode(ch) <= 591 OR unicode(ch) BETWEEN 768 AND 879 END AS in_block
  FROM chars
),
counted AS (
  SELECT audio_path, text, language, split, count(*) FILTER (is_letter) AS letters,
         count(*) FILTER (is_letter AND NOT in_block) AS foreign_letters
  FROM marked GROUP BY audio_path, text, language, split
)
SELECT * FROM counted WHERE letters > 0 AND foreign_letters * 2 > letters"""

LABEL_MANIFEST_CONSISTENCY = _WITH + """
SELECT t.example_id, t.audio_path, t.split,
       CASE WHEN NOT EXISTS (SELECT 1 FROM manifest_rows m WHERE m.audio_path = t.audio_path) THEN 'no_clip'
            WHEN NOT EXISTS (SELECT 1 FROM processed p WHERE p.audio_path = t.audio_path) THEN 'rejected'
            ELSE 'other_split' END AS reason
FROM token_labels t
WHERE NOT EXISTS (SELECT 1 FROM processed p WHERE p.audio_path = t.audio_path AND p.split = t.split)"""

_COLLATED = """
ranked AS (
  SELECT split, example_id, labels, row_number() OVER (PARTITION BY split ORDER BY example_id) - 1 AS r
  FROM token_labels WHERE split IN ('train', 'validation')
),
padded AS (
  SELECT split, example_id, r // 4 AS batch_id, (r % 4)::INTEGER AS slot,
         list_concat(labels, list_transform(range(max(len(labels)) OVER (PARTITION BY split, r // 4) - len(labels)),
                                            lambda i: -100)) AS p
  FROM ranked
),
flagged AS (
  SELECT *, bool_and(coalesce(p[1] = 1, false)) OVER (PARTITION BY split, batch_id) AS stripped FROM padded
),
collated AS (
  SELECT split, example_id, batch_id, slot, stripped, CASE WHEN stripped THEN p[2:] ELSE p END AS labels
  FROM flagged
)"""

COLLATE_LABEL_BATCHES = "WITH" + _COLLATED + """
SELECT example_id, batch_id, slot, labels FROM collated WHERE split = 'train'"""

LABEL_PADDING_WASTE = "WITH" + _COLLATED + """
SELECT split, count(DISTINCT batch_id) AS num_batches, sum(len(labels)) AS positions,
       sum(len(list_filter(labels, lambda x: x = -100))) AS pad_positions,
       sum(len(list_filter(labels, lambda x: x = -100))) / sum(len(labels)) AS pad_fraction,
       count(DISTINCT batch_id) FILTER (stripped) AS stripped_batches
FROM collated GROUP BY split"""

ATTACH_AUDIO_BYTES = """
SELECT m.audio_path, m.text, m.language, m.split, m.speaker_id, m.source, m.recorded_at, m.batch_file,
       m.received_at, c.length, c.content
FROM manifest_rows m LEFT JOIN clip_audio c ON c.audio_path = m.audio_path"""

SMOKE_RUN_SUMMARY = _WITH + """
, g AS (
  SELECT language, split, count(*) AS num_samples,
         round(sum(round(duration_seconds::DECIMAL(18, 6), 3)) / 3600, 6)::DOUBLE AS hours
  FROM processed GROUP BY language, split
)
SELECT coalesce(sum(num_samples), 0)::BIGINT AS valid_samples,
       list(struct_pack(language := language, split := split, num_samples := num_samples, hours := hours)
            ORDER BY language, split) AS stats
FROM g"""

_TEST = _SCORED + ", t AS (SELECT * FROM scored WHERE split = 'test')\n"

WORST_UTTERANCES = _TEST + """
, ranked AS (
  SELECT *, word_edits / ref_words AS wer,
         row_number() OVER (PARTITION BY run_id ORDER BY word_edits / ref_words DESC, word_edits DESC,
                            audio_path, text, language) AS rank
  FROM t WHERE ref_words > 0
)
SELECT run_id, rank::INTEGER AS rank, audio_path, text, language, prediction, word_edits, ref_words, wer
FROM ranked WHERE rank <= 20"""

WER_BY_SOURCE = _TEST + """
SELECT run_id, source, count(*) AS num_samples, sum(word_edits) AS word_edits, sum(ref_words) AS ref_words,
       sum(char_edits) AS char_edits, sum(ref_chars) AS ref_chars,
       sum(word_edits) / nullif(sum(ref_words), 0) AS wer, sum(char_edits) / nullif(sum(ref_chars), 0) AS cer
FROM t GROUP BY run_id, source"""

WER_BY_DURATION_BUCKET = _TEST + """
, banded AS (
  SELECT *, CASE WHEN duration_seconds >= 0.5 AND duration_seconds < 2 THEN '0.5-2'
                 WHEN duration_seconds >= 2 AND duration_seconds < 5 THEN '2-5'
                 WHEN duration_seconds >= 5 AND duration_seconds < 10 THEN '5-10'
                 WHEN duration_seconds >= 10 AND duration_seconds < 20 THEN '10-20'
                 WHEN duration_seconds >= 20 AND duration_seconds <= 30 THEN '20-30' END AS band
  FROM t
)
SELECT run_id, band, count(*) AS num_samples, sum(word_edits) AS word_edits, sum(ref_words) AS ref_words,
       sum(word_edits) / nullif(sum(ref_words), 0) AS wer
FROM banded GROUP BY run_id, band"""

RUN_PAIR_COMPARISON = _TEST + """
, present AS (SELECT DISTINCT run_id FROM hypotheses),
links AS (
  SELECT run_id, baseline_run_id FROM asr_runs
  WHERE baseline_run_id IS NOT NULL AND run_id IN (SELECT run_id FROM present)
    AND baseline_run_id IN (SELECT run_id FROM present)
),
matched AS (
  SELECT l.run_id, l.baseline_run_id, a.word_edits AS e, b.word_edits AS be
  FROM links l JOIN t a ON a.run_id = l.run_id
  JOIN t b ON b.run_id = l.baseline_run_id AND b.audio_path = a.audio_path AND b.text = a.text
          AND b.language = a.language AND b.split = a.split
)
SELECT l.run_id, l.baseline_run_id, count(m.e) AS num_samples, count(*) FILTER (m.e < m.be) AS better,
       count(*) FILTER (m.e > m.be) AS worse, count(*) FILTER (m.e = m.be) AS equal
FROM links l LEFT JOIN matched m ON m.run_id = l.run_id GROUP BY l.run_id, l.baseline_run_id"""

RELATIVE_WER_IMPROVEMENT = _TEST + """
, bd AS (
  SELECT run_id, coalesce(language, 'all') AS language, sum(word_edits) / nullif(sum(ref_words), 0) AS wer
  FROM t GROUP BY GROUPING SETS ((run_id, language), (run_id))
)
SELECT r.run_id, r.baseline_run_id, a.language, a.wer, b.wer AS baseline_wer,
       CASE WHEN b.wer <> 0 THEN (b.wer - a.wer) / b.wer * 100 END AS relative_improvement
FROM asr_runs r JOIN bd a ON a.run_id = r.run_id JOIN bd b ON b.run_id = r.baseline_run_id AND b.language = a.language
WHERE r.baseline_run_id IS NOT NULL"""

RESULTS_TABLE = _TEST + """
, o AS (
  SELECT run_id,
         sum(word_edits) FILTER (language = 'te') / nullif(sum(ref_words) FILTER (language = 'te'), 0) * 100 AS telugu_wer,
         sum(word_edits) FILTER (language = 'hi') / nullif(sum(ref_words) FILTER (language = 'hi'), 0) * 100 AS hindi_wer,
         sum(word_edits) FILTER (language = 'en') / nullif(sum(ref_words) FILTER (language = 'en'), 0) * 100 AS english_wer,
         sum(word_edits) / nullif(sum(ref_words), 0) * 100 AS overall_wer,
         sum(char_edits) / nullif(sum(ref_chars), 0) * 100 AS overall_cer
  FROM t GROUP BY run_id
),
hours AS (SELECT coalesce(sum(duration_seconds), 0) / 3600 AS h FROM processed)
SELECT r.run_id, r.model, r.method,
       CASE WHEN r.method = 'zero-shot' THEN 0.0 ELSE (SELECT h FROM hours) END AS dataset_hours,
       o.telugu_wer, o.hindi_wer, o.english_wer, o.overall_wer, o.overall_cer,
       CASE WHEN b.overall_wer <> 0 THEN (b.overall_wer - o.overall_wer) / b.overall_wer * 100 END
         AS relative_wer_improvement,
       r.training_hours, r.gpu_memory_gb
FROM asr_runs r LEFT JOIN o ON o.run_id = r.run_id LEFT JOIN o b ON b.run_id = r.baseline_run_id"""

HALLUCINATION_REPORT = _SCORED + f"""
, h AS (SELECT * FROM scored WHERE hyp_words > 2.0 * ref_words + 10),
hw AS (SELECT run_id, audio_path, text, language, split, {_WORDS.format(col='prediction')} AS ws FROM h),
pos AS (
  SELECT run_id, audio_path, text, language, split, unnest(ws) AS w, unnest(range(1, len(ws) + 1)) AS i FROM hw
),
islands AS (
  SELECT *, i - row_number() OVER (PARTITION BY run_id, audio_path, text, language, split, w ORDER BY i) AS grp
  FROM pos
),
runs_ AS (
  SELECT run_id, audio_path, text, language, split, max(n) AS max_repeat
  FROM (SELECT run_id, audio_path, text, language, split, w, grp, count(*) AS n FROM islands
        GROUP BY run_id, audio_path, text, language, split, w, grp)
  GROUP BY run_id, audio_path, text, language, split
)
SELECT h.run_id, h.audio_path, h.text, h.language, h.split, h.ref_words, h.hyp_words,
       coalesce(r.max_repeat, 0) AS max_repeat
FROM h LEFT JOIN runs_ r ON r.run_id = h.run_id AND r.audio_path = h.audio_path AND r.text = h.text
                       AND r.language = h.language AND r.split = h.split"""

# Jobs whose non-key columns may come from any copy of a key are stated by
# their keys (and durations) only.
NORMALIZE_MANIFEST_KEYS = _WITH + """
SELECT DISTINCT audio_path, text, language, split FROM cleaned"""

SELECT_SPLIT_ROWS_KEYS = _WITH + """
SELECT audio_path, text, language, split, duration_seconds FROM processed WHERE split = 'test'"""

PROCESSED_KEYS = _WITH + """
SELECT audio_path, text, language, split FROM processed"""

CLIP_PROBE_TABLE = "WITH RECURSIVE " + CLIP_HEADERS_CTE.strip() + """
SELECT audio_path, content_length AS length,
       CASE WHEN status <> 'ok' THEN 'unreadable'
            WHEN format_tag = 1 AND bits = 16 THEN 'pcm16'
            WHEN format_tag = 3 AND bits = 32 THEN 'float32' ELSE 'other' END AS encoding,
       CASE WHEN status = 'ok' THEN sample_rate::INTEGER END AS sample_rate,
       CASE WHEN status = 'ok' THEN channels::INTEGER END AS channels,
       CASE WHEN status = 'ok' THEN bits::INTEGER END AS bits_per_sample,
       CASE WHEN status = 'ok' THEN (present // block_align) / sample_rate ELSE -1.0 END AS duration_seconds,
       CASE WHEN status = 'ok' THEN data_offset END AS data_offset,
       CASE WHEN saw_data THEN declared END AS declared_bytes,
       CASE WHEN saw_data THEN present END AS present_bytes
FROM clip_headers"""
