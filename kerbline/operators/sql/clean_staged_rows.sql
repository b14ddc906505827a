WITH raw AS (SELECT * FROM staged_rows)
${operators/cleaned_rows}
