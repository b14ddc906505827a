SELECT row_number() OVER (ORDER BY row_no) AS position, *
FROM staged_rows
QUALIFY position BETWEEN 101 AND 150
