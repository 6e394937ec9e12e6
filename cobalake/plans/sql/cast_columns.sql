SELECT path, line_no,
    CASE WHEN regexp_full_match(coalesce(MRRecNum, ''), '^[+-]?[0-9]+$') THEN TRY_CAST(MRRecNum AS BIGINT) END AS MRRecNum,
    CASE WHEN regexp_full_match(coalesce(RecNum, ''), '^[+-]?[0-9]+$') THEN TRY_CAST(RecNum AS BIGINT) END AS RecNum,
    CASE WHEN regexp_full_match(coalesce(SeqNum, ''), '^[+-]?[0-9]+$') THEN TRY_CAST(SeqNum AS BIGINT) END AS SeqNum,
    CASE WHEN regexp_full_match(coalesce(StartBytePos, ''), '^[+-]?[0-9]+$') THEN TRY_CAST(StartBytePos AS BIGINT) END AS StartBytePos,
    CASE WHEN regexp_full_match(coalesce(APPT_CNT, ''), '^[+-]?[0-9]+$') THEN TRY_CAST(APPT_CNT AS BIGINT) END AS APPT_CNT,
    CASE WHEN regexp_full_match(coalesce(YTD_COMMISSION, ''), '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(YTD_COMMISSION AS DECIMAL(12,2)) END AS YTD_COMMISSION
FROM (SELECT * FROM cur UNION ALL SELECT * FROM prev)
