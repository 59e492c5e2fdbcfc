-- uses: commercial_documents, canonical_name
SELECT year(fecha_emision)::INT AS anio,
       if(grupo = 'Emitido', nit_emisor, nit_receptor) AS nit_empresa,
       categoria, nit_tercero, nombre, count(*) AS documents,
       coalesce(sum(base_neta), 0) AS base_neta, coalesce(sum(iva_neto), 0) AS iva_neto,
       coalesce(sum(signo * list_sum([inc, ic, inc_bolsas, ica])), 0) AS other_taxes,
       coalesce(sum(signo * rete_iva), 0) AS rete_iva,
       coalesce(sum(signo * rete_renta), 0) AS rete_renta,
       coalesce(sum(signo * rete_ica), 0) AS rete_ica
FROM commercial_documents
LEFT JOIN canonical_name ON nit = nit_tercero
GROUP BY ALL
