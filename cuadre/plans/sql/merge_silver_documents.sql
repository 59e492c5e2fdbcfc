-- uses: typed_rows
SELECT * EXCLUDE (in_bronze, survives),
       CASE WHEN bool_and(in_bronze) OVER id THEN 'untouched'
            WHEN NOT bool_or(in_bronze) OVER id THEN 'inserted'
            WHEN in_bronze THEN 'stale'
            ELSE 'updated' END AS merge_action
FROM typed_rows
WINDOW id AS (PARTITION BY cufe_cude)
QUALIFY row_number() OVER (id ORDER BY _fecha_carga DESC, _archivo_origen DESC, in_bronze) = 1
