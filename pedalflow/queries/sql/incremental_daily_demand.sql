-- However the rows are split into batches, the mart ends as a full build would leave it.
SELECT * FROM $daily_demand
