-- uses: address_keys
SELECT * FROM address_keys SEMI JOIN city_lines USING (address)
