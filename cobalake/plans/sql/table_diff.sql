SELECT
    (SELECT count(*) FROM (SELECT CycleDate, RecType, MRID_AGENT_NO, MRID_FILLER, MRRecNum, RecNum, SeqNum, StartBytePos, AGENT_NAME, AGENT_LEVEL, HIRE_DATE, AGENT_STATUS, YTD_COMMISSION, REGION, APPT_CNT FROM cur EXCEPT SELECT CycleDate, RecType, MRID_AGENT_NO, MRID_FILLER, MRRecNum, RecNum, SeqNum, StartBytePos, AGENT_NAME, AGENT_LEVEL, HIRE_DATE, AGENT_STATUS, YTD_COMMISSION, REGION, APPT_CNT FROM prev)) AS curr_vs_prev,
    (SELECT count(*) FROM (SELECT CycleDate, RecType, MRID_AGENT_NO, MRID_FILLER, MRRecNum, RecNum, SeqNum, StartBytePos, AGENT_NAME, AGENT_LEVEL, HIRE_DATE, AGENT_STATUS, YTD_COMMISSION, REGION, APPT_CNT FROM prev EXCEPT SELECT CycleDate, RecType, MRID_AGENT_NO, MRID_FILLER, MRRecNum, RecNum, SeqNum, StartBytePos, AGENT_NAME, AGENT_LEVEL, HIRE_DATE, AGENT_STATUS, YTD_COMMISSION, REGION, APPT_CNT FROM cur)) AS prev_vs_curr
