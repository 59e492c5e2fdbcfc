SELECT * FROM categoria_etiqueta
