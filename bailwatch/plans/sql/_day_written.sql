days AS (SELECT {{as_of}} AS as_of),
watch_src AS (SELECT t.*, days.as_of FROM typed_w t, days WHERE days.as_of >= t.notice),
due_src AS (
    SELECT t.*, days.as_of FROM typed_w t, days
    WHERE days.as_of >= t.notice AND t.lease_type <> '4'
      AND (t.end_date = days.as_of OR t.end_date - 243 = days.as_of)
)
