-- Each document with the reason for rejecting it, if there is one.
WITH types AS (
    SELECT *,
           [json_type(doc, '$.list_item_pedi'), json_type(doc, '$.list_envo')]
               || json_type(doc, '$.list_envo[*].list_item_envo') AS arrays,
           json_type(doc, '$.list_item_pedi[*]') || json_type(doc, '$.list_envo[*]')
               || json_type(doc, '$.list_envo[*].list_item_envo[*]') AS elements,
           json_type(doc, '$.list_item_pedi[*].vlr_oril')
               || json_type(doc, '$.list_item_pedi[*].vlr_prod')
               || json_type(doc, '$.list_item_pedi[*].vlr_prod_ofrt_desc') AS prices,
           json_extract(doc, '$.list_item_pedi[*].qtd_item_pedi')
               || json_extract(doc, '$.list_envo[*].list_item_envo[*].qtd_prod') AS quantities
    FROM json_documents
)
SELECT * EXCLUDE (arrays, elements, prices, quantities),
       CASE
           WHEN doc IS NULL THEN 'malformed'
           WHEN len([t FOR t IN arrays IF t NOT IN ('ARRAY', 'NULL')]) > 0
               OR len([t FOR t IN elements IF t NOT IN ('OBJECT', 'NULL')]) > 0
               OR len([t FOR t IN prices IF t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]) > 0
               OR len([q FOR q IN quantities IF json_type(q) <> 'NULL' AND (
                   json_type(q) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(q AS BIGINT) IS NULL
               )]) > 0 THEN 'wrong_type'
           WHEN (doc ->> 'txt_detl_idt_pedi_pgto') IS NULL THEN 'no_key'
       END AS reason
FROM types
