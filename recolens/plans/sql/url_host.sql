-- needs: link_parts
SELECT url, validated_url, host FROM link_parts
