WITH raw AS (${sources/page_records})
${operators/typed_rows}
