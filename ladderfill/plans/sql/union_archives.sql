SELECT vin, counttotaltrips, score_dt, idl, train_flag, exposure, first_claim_date, garage_zip, pd_cnt, meterstotaldistance, DistancePerTrip, daysbtwfirstandlasttripinclusive FROM archive_spring
UNION ALL
SELECT vin, counttotaltrips, score_dt, idl, train_flag, exposure, first_claim_date, garage_zip, pd_cnt, meterstotaldistance, DistancePerTrip, daysbtwfirstandlasttripinclusive FROM archive_autumn
